"""A small clinical database of edge cases: nearly every value is null, tied, on a boundary or malformed.

All data is synthetic, including the names, the provider numbers and the corrupted text.
"""

import json
import random
import uuid
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
TIME = pa.timestamp("us")
MONEY = pa.decimal128(12, 2)
METRICS = pa.list_(pa.struct({"name": TEXT, "value": pa.int32()}))
UUID_NAMES = ("id", "parent_id", "facility_id", "patient_id", "physician_id")
SCHEMA_BY_TABLE = {"facility": "org", "physician": "org", "procedure_code": "ref"}

# "nan" would be inferred as a number if partition values were not read as strings.
TENANTS = ("avenor", "avenor", "brelwick", "corvane", "hartoln", "nan")
LANDED_TENANTS = (
    "avenor",
    "avenor",
    "brelwick",
    "corvane",
    "gulvey",
    "nan",
    "rookvale",
)

# Load boundaries and a time in New York's DST gap, with values on both sides of each threshold.
_BASE_TIMES = [
    datetime(2024, 1, 5),
    datetime(2024, 2, 1),
    datetime(2024, 3, 1),
    datetime(2024, 3, 10, 2, 30),
]
COMMIT_TIMES = [
    base_time + timedelta(hours=hours, microseconds=micros)
    for base_time in (*_BASE_TIMES, datetime(2024, 3, 28))
    for hours in (-72, 0, 1, 2, 24)
    for micros in (-1, 0, 1)
]
TIMES = [
    *COMMIT_TIMES,
    *[None] * 9,
    datetime(1, 1, 1),
    datetime(2023, 5, 5),
    datetime(2024, 4, 1),
]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi"\n',
    "back\\slash",
    "ünï 漢 😀",
    "～",
    "x" * 3000,
]
AMOUNTS = [None, *map(Decimal, ("0.00", "-0.50", "12.30", "9999999999.99"))]
DATES = [
    None,
    date(1900, 1, 1),
    date(1980, 2, 29),
    date(2024, 4, 1),
    date(2100, 1, 1),
    date(2100, 1, 2),
    date.max,
]
INTEGERS = [None, 0, -1, 7, 2**31 - 1, -(2**31)]
BOOLEANS = [None, True, False]
UUIDS = [str(uuid.UUID(int=random.Random(seed).getrandbits(128))) for seed in range(24)]
EDGE_CASE_UUIDS = [
    UUIDS[0].upper(),
    UUIDS[1].replace("-", ""),
    UUIDS[2] + "\n",
    "{" + UUIDS[3] + "}",
    "",
    "g" * 32,
]
IDS = UUIDS + EDGE_CASE_UUIDS
LINKS = [*IDS, None, None, None]

MALFORMED_DATES = [
    "2023-02-29",
    "0000-01-01",
    "2024-1-1",
    " 2024-01-01",
    "2024-01-01\n",
    "2024",
    "",
    "0001-01-01",
]
MALFORMED_INTEGERS = [
    "007",
    "-0",
    "+1",
    " 1",
    "1.0",
    "2147483648",
    "-2147483648",
    "٣",
    "-",
    "",
    "9" * 30,
]
MALFORMED_BOOLEANS = ["TRUE", "t", "1", "yes", "true ", ""]
MALFORMED_JSON = [
    *(
        "",
        "null",
        "[",
        "[1]",
        "[[]]",
        '["a"]',
        "[] []",
        "[],1",
        "[null,]",
        " [ null , { } ] ",
    ),
    *(
        '{"name":"a","value":1}',
        '[{"name":"a","value":1}] x',
        "[{'name':'a'}]",
        '[{"name":1}]',
        '[{"value":"1"}]',
    ),
    *(
        '[{"value":1.5}]',
        '[{"value":2147483648}]',
        '[{"value":true}]',
        '[{"Name":"a","VALUE":1}]',
    ),
    '[{"value": -5, "extra": [1, {"name": 2}], "name": "\\u00e9\\n"}]',
]


def write_edge_case_clinic(folder: Path, seed: int = 0) -> str:
    """Write all source, landed and control tables into a folder and return its path."""
    tables = _generate_source_tables(random.Random(seed))
    tables |= _generate_control_tables(
        random.Random(seed), tables
    ) | _generate_landed_tables(random.Random(seed), tables)
    tables["patient_change"] = _generate_change_feed(
        random.Random(seed), tables["patient"]
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _table(rng: random.Random, keys: dict, columns: dict, repeats: int = 0) -> pa.Table:
    """Build a table with one row per key, random values in the other columns, and ``repeats`` duplicate rows."""
    count = len(next(iter(keys.values())))
    sampled = {
        name: pa.array(rng.choices(options, k=count), dtype)
        for name, (dtype, options) in columns.items()
    }
    indices = [*range(count), *rng.choices(range(count), k=repeats)]
    return pa.table(keys | sampled).take(rng.sample(indices, len(indices)))


def _generate_change_feed(rng: random.Random, table: pa.Table) -> pa.Table:
    """Generate out-of-order upserts and deletes for the table's keys, with tied commit times and duplicate events."""
    keys, values = (table.take(rng.choices(range(len(table)), k=200)) for _ in range(2))
    payload = {
        name: (keys if name in ("id", "tenant") else values)[name]
        for name in table.column_names
    }
    times = {
        "committed_at": (TIME, COMMIT_TIMES[::25]),
        "received_at": (TIME, [*COMMIT_TIMES, datetime(2024, 4, 1)]),
    }
    deleted = {"deleted": (pa.bool_(), [False, False, True])}
    return _table(
        rng, {"change_id": list(range(200)), **payload}, deleted | times, repeats=10
    )


def _generate_unique_keys(rng: random.Random, ids: list, count: int) -> dict:
    pairs = sorted({(rng.choice(ids), rng.choice(TENANTS)) for _ in range(count)})
    return {"id": [key for key, _ in pairs], "tenant": [tenant for _, tenant in pairs]}


def _generate_source_tables(rng: random.Random) -> dict[str, pa.Table]:
    readings = [
        None,
        *({"name": name, "value": value} for name in TEXTS[:9] for value in INTEGERS),
    ]
    metrics = (
        METRICS,
        [None, *(rng.choices(readings, k=size % 5) for size in range(25))],
    )
    text = (TEXT, TEXTS)
    fk = (TEXT, LINKS)
    time = (TIME, TIMES)
    money = (MONEY, AMOUNTS)
    flag = (pa.bool_(), BOOLEANS)
    day = (pa.date32(), DATES)
    number = (pa.int32(), INTEGERS)
    audit_cols = {"created_at": time, "updated_at": time}
    commit_col = {"committed_at": (TIME, COMMIT_TIMES)}
    encounter_ids = [*[1] * 12, *range(2, 25), 2**62]
    npis = [
        None,
        "0000000000",
        "123",
        "9000000001\n",
        "0000000007",
        *(str(9000000000 + n) for n in range(70)),
    ]
    utc_times = [
        None,
        datetime(2024, 1, 1, tzinfo=UTC),
        datetime(2023, 11, 5, 6, 30, 0, 1, tzinfo=UTC),
    ]
    facility = {
        **{
            "code": text,
            "description": text,
            "parent_id": fk,
            "beds": number,
            "accredited": flag,
            "opened_on": day,
        },
        "floor_area": (pa.float64(), [None, 0.1, 1e7, -0.0, 5e-324, float("inf")]),
        "cost_ratio": (
            pa.decimal128(38, 18),
            [None, Decimal("1e-18"), Decimal("9" * 20)],
        ),
        "services": (pa.list_(TEXT), [None, [], [None], TEXTS[:9]]),
        "badge": (pa.binary(), [None, b"", b"\x00\xff"]),
        "inspected_at": (pa.timestamp("us", "UTC"), utc_times),
    }
    physician = {
        "ehr_id": (TEXT, [None, "", *map(str, range(14))]),
        **{
            "npi": (TEXT, npis),
            "last_name": text,
            "middle_name": text,
            "first_name": text,
            "facility_id": fk,
        },
    }
    patient = {
        "facility_id": fk,
        "full_name": text,
        "dob": day,
        "amount": money,
        "visits": number,
        "active": flag,
    }
    encounter = {
        **{
            "tenant": (TEXT, TENANTS),
            "id": (pa.int64(), encounter_ids),
            "patient_id": (TEXT, [None, *UUIDS[:2]]),
        },
        **{
            "physician_id": (TEXT, [None, UUIDS[0]]),
            "status": (TEXT, TEXTS[:2]),
            "amount": (MONEY, AMOUNTS[::2]),
        },
    }
    observation = {
        **{
            "patient_id": fk,
            "encounter_id": (pa.int64(), [None, 99, *encounter_ids]),
            "metrics": metrics,
        },
        **{"note": text, "created_at": (TIME, [*TIMES * 3, datetime.max])},
    }
    code = {
        **{
            "tenant": (TEXT, TENANTS),
            "code": (TEXT, TEXTS[8:10]),
            "description": (TEXT, TEXTS[:2]),
        },
        **{
            "fee": (MONEY, AMOUNTS[:2]),
            "billable": (pa.bool_(), BOOLEANS[:2]),
            "valid_from": (pa.date32(), DATES[:2]),
        },
    }
    observation_ids = [*range(-5, 110), *range(2**62, 2**62 + 40), 2**63 - 1, -(2**63)]
    return {
        "facility": _table(rng, _generate_unique_keys(rng, IDS, 300), facility),
        "physician": _table(
            rng, _generate_unique_keys(rng, IDS, 120), physician | audit_cols
        ),
        "patient": _table(
            rng,
            _generate_unique_keys(rng, IDS, 150),
            patient | {"metrics": metrics} | audit_cols,
        ),
        "encounter": _table(
            rng,
            {"change_id": list(range(400))},
            encounter | audit_cols | commit_col,
            repeats=60,
        ),
        "observation": _table(
            rng,
            _generate_unique_keys(rng, observation_ids, 500),
            observation | commit_col,
            repeats=60,
        ),
        "procedure_code": _table(
            rng,
            {"id": rng.choices([None, *UUIDS[:4], *EDGE_CASE_UUIDS], k=200)},
            code,
            repeats=30,
        ),
    }


def _generate_landed_tables(
    rng: random.Random, sources: dict[str, pa.Table]
) -> dict[str, pa.Table]:
    def serialize(value):
        if value is None or isinstance(value, date):
            return value and value.isoformat()
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"))

    def build_table(
        source: pa.Table,
        text_columns: tuple[str, ...],
        bad_values: dict[str, list],
        count: int,
    ) -> pa.Table:
        rows = [dict(row) for row in rng.choices(source.to_pylist(), k=count)]
        for row in rows:
            row.update({name: serialize(row[name]) for name in text_columns})
            if rng.random() < 0.6:
                row.update(
                    {
                        name: rng.choice(options)
                        for name, options in bad_values.items()
                        if rng.random() < 0.5
                    }
                )
            if row["tenant"] not in LANDED_TENANTS:
                row["tenant"] = rng.choice(LANDED_TENANTS[-3:])
        fields = [
            field.with_type(TEXT) if field.name in text_columns else field
            for field in source.schema
        ]
        return pa.Table.from_pylist(rows, pa.schema(fields))

    bad_values = {
        "dob": MALFORMED_DATES,
        "visits": MALFORMED_INTEGERS,
        "active": MALFORMED_BOOLEANS,
        "metrics": MALFORMED_JSON,
    }
    return {
        "landed_patient": build_table(
            sources["patient"],
            tuple(bad_values),
            bad_values | {"id": LINKS, "updated_at": TIMES},
            180,
        ),
        "landed_procedure_code": build_table(
            sources["procedure_code"], ("billable", "valid_from"), {"fee": AMOUNTS}, 250
        ),
    }


def _generate_control_tables(
    rng: random.Random, sources: dict[str, pa.Table]
) -> dict[str, pa.Table]:
    catalog = [
        {
            **{
                "table_schema": SCHEMA_BY_TABLE.get(name, "care"),
                "table_name": name,
                "table_type": "BASE TABLE",
            },
            **{
                "column_name": field.name,
                "ordinal_position": position,
                **_catalog_type(field),
            },
        }
        for name, table in sources.items()
        for position, field in enumerate(table.drop_columns("tenant").schema, start=1)
    ]
    catalog.append(catalog[0] | {"table_name": "open_facility", "table_type": "VIEW"})
    status = [
        (
            tenant,
            SCHEMA_BY_TABLE.get(name, "care"),
            variant,
            None if tenant == "corvane" else rng.choice(COMMIT_TIMES),
        )
        for tenant in sorted(set(LANDED_TENANTS))
        for name in sources
        for variant in (name, name.upper())
    ]
    all_tenants = "avenor|brelwick|corvane|hartoln|nan|quenlow"
    mapping = [
        (
            2,
            "clinic",
            "org",
            "physician",
            "insight",
            "staff",
            "y",
            all_tenants,
            "avenor|avenor|",
        ),
        (
            3,
            "clinic",
            "org",
            "*",
            "in/sight",
            "..",
            "y",
            all_tenants,
            "avenor| brelwick|o'hare",
        ),
        (
            4,
            "clinic",
            "care",
            "*",
            "insight",
            "bedside",
            "y",
            "avenor||nan| corvane",
            all_tenants,
        ),
        (
            5,
            "clinic",
            "care",
            "encounter",
            "insight",
            "",
            "y",
            all_tenants,
            all_tenants,
        ),
        (6, "clinic", "care", "patient", "insight", "people", "Y", "avenor", None),
        (
            7,
            "clinic",
            "ref",
            "procedure_code",
            "insight",
            "trial",
            "y",
            "avenor",
            "avenor",
        ),
        (
            10,
            "clinic",
            "ref",
            "procedure_code",
            "insight",
            'look, "up"',
            "y",
            None,
            "avenor|nan|rookvale",
        ),
        (
            11,
            "ledger",
            "ref",
            "procedure_code",
            "money",
            "books",
            "y",
            all_tenants,
            all_tenants,
        ),
        (
            12,
            "clinic",
            "org",
            "open_facility",
            "insight",
            "network",
            "y",
            all_tenants,
            all_tenants,
        ),
        (13, *[None] * 8),
    ]
    status_columns = ["tenant", "schema_name", "table_name", "last_processed_timestamp"]
    mapping_columns = [
        *(
            "line_no",
            "source_database",
            "source_schema",
            "source_table",
            "target_database",
            "target_schema",
        ),
        *("generate_code", "load_source_data_clients", "dynamic_table_clients"),
    ]
    return {
        "source_columns": pa.Table.from_pylist(rng.sample(catalog, len(catalog))),
        "processing_status": pa.table(
            list(map(list, zip(*status))), names=status_columns
        ),
        "table_mapping": pa.table(
            list(map(list, zip(*mapping))), names=mapping_columns
        ),
    }


def _catalog_type(field: pa.Field) -> dict:
    data_type = "text"
    if pa.types.is_timestamp(field.type):
        data_type = f"timestamp {'with' if field.type.tz else 'without'} time zone"
    elif pa.types.is_decimal(field.type):
        data_type = "numeric"
    elif pa.types.is_integer(field.type):
        data_type = "bigint"
    elif field.name in UUID_NAMES:
        data_type = "uuid"
    precision, scale = (12, 2) if field.type == MONEY else (None, None)
    udt_name = "_Metric_value" if field.type == METRICS else data_type
    return {
        "data_type": data_type,
        "numeric_precision": precision,
        "numeric_scale": scale,
        "udt_name": udt_name,
    }
