import json

from tenantsync.operators.metrics import unnest_readings
from tests.helpers import collect_multiset, create_df, values

VALID_JSON_CASES = {
    "[]": [],
    " [ null , { } ]\n": [(None, None), (None, None)],
    '[{"name":"a","value":-2147483648},null]': [("a", -(2**31)), (None, None)],
    '[{"value": 5, "extra": [1, {"name": 2}], "name": "\\u00e9\\n"}]': [("é\n", 5)],
    '[{"Name":"a","VALUE":1}]': [(None, None)],
    '[{"name":"a","value":1,"x":{"k":1,"k":2,"name":1,"name":2},"x":0}]': [("a", 1)],
    '[{"n\\u0061me" : "\\"x\\":", "1:value": "y"}]': [('"x":', None)],
    json.dumps([{"name": "long", "value": 1}] * 20_000, separators=(",", ":")): [
        ("long", 1)
    ]
    * 20_000,
}
# Intentionally malformed test inputs.
INVALID_JSON_CASES = [
    *(
        "",
        "null",
        "[",
        "[1]",
        "[[]]",
        "[] []",
        "[],1",
        "[]]",
        "[null,]",
        '{"name":"a"}',
        "[{'name':'a'}]",
    ),
    *(
        '[{"name":1}]',
        '[{"value":"1"}]',
        '[{"value":1.5}]',
        '[{"name":"a\tb","value":1}]',
    ),
    *('[{"name":"a","value":01}]', '[{"name":"a","value":2147483648}]'),
    *('[{"name":"a","name":"b"}]', '[{"n\\u0061me":1}]', '[{"name":"a:'),
]


def test_unnest_readings_explodes_valid_arrays_and_quarantines_invalid_json(spark):
    landed_df = create_df(
        spark,
        "id int, metrics string",
        *enumerate([*VALID_JSON_CASES, *INVALID_JSON_CASES, None]),
    )
    readings_df, quarantined_df = unnest_readings(landed_df, ["id"], "metrics")
    expected = [
        (row_id, n, *reading)
        for row_id, items in enumerate(VALID_JSON_CASES.values())
        for n, reading in enumerate(items, 1)
    ]
    assert collect_multiset(readings_df) == dict.fromkeys(expected, 1)
    assert values(quarantined_df, "metrics") == sorted(INVALID_JSON_CASES)
