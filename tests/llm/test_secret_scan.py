# All credentials in this file are fake test values.

from hashlib import sha256

import pyarrow as pa
import pytest

from tenantsync.llm.assignments import name_sensitivity, score_literals
from tenantsync.llm.queries import secret_spans
from tenantsync.llm.secret_scan import (
    LITERAL,
    _map_candidate_texts,
    find_secrets,
    redact_secrets,
    scan_text_for_secrets,
)
from tests.helpers import collect_multiset
from tests.llm.corpus import documents

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY_ID = "AKIA" + "MADEUP" * 2


def literals(text):
    return [
        (text[finding.start : finding.end], finding.name)
        for finding in scan_text_for_secrets(text)
        if finding.kind == LITERAL
    ]


@pytest.mark.parametrize(
    "text, name",
    [
        ('db_pwd = "Xy7!pQ"', "db_pwd"),
        ("export DB_PASS=Xy7!pQ", "DB_PASS"),
        ('{"db": {"clientSecret": "Xy7!pQ"}}', "clientSecret"),
        ("auth:\n  private_key: Xy7!pQ\n", "private_key"),
        ("<db><pwd>Xy7!pQ</pwd></db>", "pwd"),
        ("pwd: str = b'Xy7!pQ'", "pwd"),
        ('settings["signing-key"] := `Xy7!pQ`', "signing-key"),
        ("'passphrase' => 'Xy7!pQ',", "passphrase"),
        ("env: run --db-pass=Xy7!pQ", "db-pass"),
        ('connect(user="reader", credentials="Xy7!pQ")', "credentials"),
        ('static char pwd[] = "Xy7!pQ";', "pwd"),
        ('var apiKey string = "Xy7!pQ"', "apiKey"),
        ('#define API_KEY "Xy7!pQ"', "API_KEY"),
        ("ENV DB_PASS Xy7!pQ", "DB_PASS"),
        ("ENV DB_PASS=Xy7!pQ", "DB_PASS"),
        ('pwd = """Xy7!pQ"""', "pwd"),
        ('pwd = "Xy7!pQ"\n"""What it is for."""', "pwd"),
        ('<add key="DbPwd" value="Xy7!pQ"/>', "DbPwd"),
        ("- name: DB_PASS\n  value: Xy7!pQ\n- name: PORT\n  value: a5432b", "DB_PASS"),
        ('source = "Server=db;Uid=reader1;Pwd=Xy7!pQ"', "Pwd"),
        ("script = '''\npwd = 'Xy7!pQ'\n'''", "pwd"),
        ('"user": "reader"\n"pwd": "Xy7!pQ"\n"host": "db1.test"', "pwd"),
    ],
)
def test_detects_secrets_across_assignment_syntaxes(text, name):
    assert literals(text) == [("Xy7!pQ", name)]


def test_constants_propagate_through_variables_and_concatenation():
    source = 'a = "Xy7"\nb = a + "!pQ"\nc = "Zz9!other"\nself.pwd = b'
    assert literals(source) == [("Xy7", "self.pwd"), ("!pQ", "self.pwd")]
    assert literals('X=ab12cd!\nAPI_KEY="${X}"') == [("ab12cd!", "API_KEY")]


@pytest.mark.parametrize(
    "source",
    [
        'a = "Xy7"\nb = "!pQ1"\npwd = f"{a}{b}"',
        "a=Xy7\nb=!pQ1\npwd=${a}${b}",
        "$a = 'Xy7'; $pwd = $a . '!pQ1';",
        'pwd = (\n    "Xy7"\n    "!pQ1"\n)',
    ],
)
def test_detects_all_parts_of_concatenated_secret(source):
    assert literals(source) == [("Xy7", "pwd"), ("!pQ1", "pwd")]


@pytest.mark.parametrize(
    "form", ['private_key = """{}"""\nport = 5432', "private_key: |\n  {}\nport: 5432"]
)
def test_detects_multiline_key_as_single_span(form):
    key = "-----BEGIN MADE UP KEY-----\n  bWFkZSB1cA+1\n  -----END MADE UP KEY-----"
    assert literals(form.format(key)) == [(key, "private_key")]


def test_reference_resolves_to_latest_preceding_assignment():
    assert literals('v = "Old1!old"\nv = "New2!new"\npwd = v\nv = "Late3!late"') == [
        ("New2!new", "pwd")
    ]


@pytest.mark.parametrize(
    "text",
    [
        'pwd = read("Xy7!pQ")',
        "pwd = user_input",
        'pwd = "${FROM_ENVIRONMENT}"',
        'pwd = "changeme1!"',
        'pwd = "********"',
        'token_url = "https://a.test/1"',
        'if pwd == "Xy7!pQ":',
        'compass = "Xy7!pQ"',
        "The secret: nobody knows.",
        'pwd = "Please enter it again."',
        'prompt = "pwd: "+first1+"!"',
        '<input name="pwd" type="text" value="Xy7!pQ"/>',
    ],
)
def test_ignores_non_secret_assignments(text):
    assert literals(text) == []


def test_names_are_ranked_by_sensitivity():
    assert [
        name_sensitivity(name) for name in ("dbPassword", "API_KEY", "auth", "sort_key")
    ] == [1.0, 0.9, 0.7, 0.0]


@pytest.mark.parametrize(
    "text", ["a:" * 20_000, 'a="' * 20_000, 'x="a1!"\n' + "x=x + x\n" * 5_000], ids=len
)
def test_adversarial_inputs_take_linear_time(text):
    assert score_literals(text) == []


@pytest.mark.parametrize(
    "unit", ['a="""', "a=(", "a: |\n ", 'a="b" ', "ENV ", "a=\"b='c=`", "-----BEGIN "]
)
def test_unterminated_constructs_take_linear_time(unit):
    assert score_literals(unit * 50_000) == []


def test_patterns_use_code_point_offsets_and_drop_short_matches():
    text = f'🙂 TOKEN = "{HEX_SECRET}" {AWS_ACCESS_KEY_ID} {AWS_ACCESS_KEY_ID[:-1]} {HEX_SECRET[:-1]} passwd=short'
    expected = [
        ("assign", 11, 43),
        ("hex", 11, 43),
        (LITERAL, 11, 43),
        ("access", 45, 61),
    ]
    assert [finding[:3] for finding in scan_text_for_secrets(text)] == expected


def test_secret_spans_are_full_matches_sorted_by_start_offset(spark, tmp_path):
    texts = [
        f'🙂 TOKEN = "{HEX_SECRET}" {AWS_ACCESS_KEY_ID}',
        f"{HEX_SECRET}apikey:{AWS_ACCESS_KEY_ID}",
        "my_passwd=abcdefgh secret=abcdefg",
        None,
    ]
    documents(spark, *enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (
            0,
            1,
            1,
            1,
            "assign:2:43,hex:11:43,access:45:61",
            "assign:2:43,hex:11:43,literal:11:43,access:45:61",
        ),
        (
            1,
            1,
            1,
            1,
            "hex:0:33,assign:32:55,access:39:55",
            "hex:0:33,assign:32:55,access:39:55",
        ),
        (2, 1, 0, 0, "assign:3:18", "assign:3:18"),
        (3, 0, 0, 0, "", ""),
    ]
    actual = collect_multiset(
        secret_spans(spark, str(tmp_path)),
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        "base_sha256",
        "spans",
    )
    assert actual == {
        (*counts, sha256(base_spans.encode()).hexdigest(), spans): 1
        for *counts, base_spans, spans in expected
    }


def test_maps_full_candidate_texts_in_sliced_arrow_array():
    texts = pa.array(["left out", HEX_SECRET, "prose", None, AWS_ACCESS_KEY_ID]).slice(
        1
    )
    assert _map_candidate_texts(texts, str, "skipped") == [
        HEX_SECRET,
        "skipped",
        "skipped",
        AWS_ACCESS_KEY_ID,
    ]


def test_handles_null_empty_long_and_duplicate_documents(spark):
    long_text = "word " * 400_000 + AWS_ACCESS_KEY_ID
    docs_df = documents(
        spark,
        (1, None),
        (2, ""),
        (None, HEX_SECRET),
        (3, long_text),
        (4, AWS_ACCESS_KEY_ID),
        (4, AWS_ACCESS_KEY_ID),
    )
    result_df = find_secrets(docs_df).selectExpr(
        "doc_id", "size(secrets)", "get(secrets, 0).end"
    )
    assert collect_multiset(result_df) == {
        (1, 0, None): 1,
        (2, 0, None): 1,
        (None, 1, 32): 1,
        (3, 1, len(long_text)): 1,
        (4, 1, 16): 2,
    }
    assert find_secrets(documents(spark)).isEmpty()


def test_scans_declarations_without_equals_sign(spark):
    docs_df = documents(spark, (1, '#define PWD "Xy7!pQ"'), (2, "ENV PWD Xy7!pQ"))
    assert collect_multiset(redact_secrets(docs_df, mask="*"), "text") == {
        ('#define PWD "*"',): 1,
        ("ENV PWD *",): 1,
    }


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    input_rows = [
        (1, f'{AWS_ACCESS_KEY_ID} and token="{HEX_SECRET}" é'),
        (2, 'a = "Xy7!pQ"; pwd = a'),
        (3, "note: no"),
        (4, None),
        (5, ""),
    ]
    expected_rows = [(1, '* and token="*" é'), (2, 'a = "*"; pwd = a'), *input_rows[2:]]
    assert collect_multiset(
        redact_secrets(documents(spark, *input_rows), mask="*")
    ) == collect_multiset(documents(spark, *expected_rows))
