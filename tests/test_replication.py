from dataclasses import replace

import pytest
from tenantsync.sources.mapping import (
    Assignment,
    Target,
    assign_tables,
    get_enabled_lines,
    read_mapping_csv,
)
from tests.helpers import day, create_df, values
from tests.shop import CLICK_SCHEMA, CLICKS, COLOUR_SCHEMA, COLOURS

TARGET = Target("insight", "sales")
MAPPING_CSV = """\
source_database,source_schema,source_table,target_database,target_schema,generate_code,\
load_source_data_clients,dynamic_table_clients
shop,sales,clicks,insight,early,y,a,a
shop,sales,clicks,insight,,y,a||b|a,a
shop,sales,*,insight,sales,y,a|b|quiet,"a| b"
shop,sales,colours,insight,sales,Y,c,c
other,sales,colours,insight,sales,y,c,c
shop,sales,colors,insight,sales,y,c,c
"""


@pytest.fixture
def mapping_csv(tmp_path):
    path = tmp_path / "mapping.csv"
    path.write_text(MAPPING_CSV)
    return str(path)


@pytest.fixture
def tables(spark):
    return {
        CLICKS: create_df(
            spark, CLICK_SCHEMA, ("a", 1, day(1)), ("b", 2, day(2)), ("c", 3, day(3))
        ),
        COLOURS: create_df(
            spark, COLOUR_SCHEMA, ("a", 1, "red"), ("b", 2, "blue"), ("c", 3, "green")
        ),
    }


def test_explicit_table_mapping_takes_precedence_over_later_wildcard(
    spark, mapping_csv
):
    lines = get_enabled_lines(read_mapping_csv(spark, mapping_csv), "shop")
    unmapped_table = replace(COLOURS, schema="stock")
    assert assign_tables(lines, [CLICKS, COLOURS, unmapped_table]) == [
        Assignment(CLICKS, ("a", "b"), ("a",), None),
        Assignment(COLOURS, ("a", "b", "quiet"), ("a", " b"), TARGET),
        Assignment(unmapped_table),
    ]
