"""Column layout of the housing tables.

The property table has 58 columns in a fixed order; several jobs bind fields
by position, so the order below is part of the table layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 58 property columns with their types, in table order.
PROPERTY_DDL = (
    "id_parcel bigint, aircon string, architectural_style string, area_basement double, "
    "num_bathroom double, num_bedroom double, framing string, quality string, "
    "num_bathroom_calc double, deck string, area_firstfloor_finished double, "
    "area_total_calc double, area_live_finished double, area_liveperi_finished double, "
    "area_total_finished double, area_unknown double, area_base double, no_fip string, "
    "num_fireplace double, num_bath double, num_garage double, area_garage double, "
    "flag_tub string, heating string, latitude double, longitude double, area_lot double, "
    "num_pool double, area_pool double, s_h string, pool_sh string, pool_nosh string, "
    "zoning_landuse_county string, zoning_landuse string, zoning_property string, "
    "rawcensus double, region_city string, region_county string, region_neighbor string, "
    "region_zip string, num_room double, story double, num_75_bath double, material string, "
    "num_unit double, area_patio double, area_shed double, build_year string, "
    "num_story double, flag_fireplace string, tax_building double, tax_total double, "
    "tax_year double, tax_land double, tax_property double, tax_delinquency double, "
    "tax_delinquency_year double, census double"
)

_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
    "string": T.StringType(), "timestamp": T.TimestampType(), "date": T.DateType(),
}


def ddl_schema(ddl: str) -> T.StructType:
    """Turn a flat 'name type, ...' list into a StructType without a Spark session."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _SIMPLE_TYPES[type_name], True))
    return T.StructType(fields)


PROPERTY_SCHEMA = ddl_schema(PROPERTY_DDL)
PROPERTY_COLUMNS: list[str] = [f.name for f in PROPERTY_SCHEMA.fields]
PROPERTY_TYPES: dict[str, str] = {f.name: f.dataType.simpleString() for f in PROPERTY_SCHEMA.fields}

SALES_DDL = "parcel_id bigint, logerror double, transaction_date string, loaded_at timestamp"
SALES_SCHEMA = ddl_schema(SALES_DDL)

# The eleven category columns that are encoded as model features.
CATEGORY_COLUMNS = [
    "aircon", "quality", "heating", "zoning_landuse_county", "zoning_landuse",
    "zoning_property", "region_city", "region_neighbor", "region_zip", "build_year", "no_fip",
]

# The fifteen numeric feature columns that are mean-filled, in table order.
NUMERIC_FEATURES = [
    "num_bathroom", "num_bedroom", "area_total_calc", "num_garage", "area_garage",
    "latitude", "longitude", "area_lot", "num_room", "num_unit", "num_story",
    "tax_building", "tax_year", "tax_land", "tax_property",
]

# Codes that hold numbers as text; the model-selection features read them as numbers.
NUMERIC_CODE_COLUMNS = ["build_year", "no_fip"]

# Low-value columns removed by name before modelling (31 columns).
LOW_VALUE_COLUMNS = [
    "architectural_style", "area_basement", "framing", "num_bathroom_calc", "deck",
    "area_firstfloor_finished", "area_live_finished", "area_liveperi_finished",
    "area_total_finished", "area_unknown", "area_base", "num_fireplace", "num_bath",
    "flag_tub", "num_pool", "area_pool", "s_h", "pool_sh", "pool_nosh", "rawcensus",
    "region_county", "story", "num_75_bath", "material", "area_patio", "area_shed",
    "flag_fireplace", "tax_total", "tax_delinquency", "tax_delinquency_year", "census",
]

# 0-based positions removed by the position-based variant (31 positions). It keeps
# tax_total and drops area_total_calc, unlike the name-based list.
DROPPED_POSITIONS = [
    2, 3, 6, 8, 9, 10, 11, 12, 13, 14, 15, 16, 18, 19, 22, 27, 28, 29, 30, 31,
    35, 37, 41, 42, 43, 45, 46, 49, 55, 56, 57,
]

# Fields kept from a raw line that splits into 59 pieces at every comma (a quoted
# comma inside zoning_property); lines of any other width keep KEPT_POSITIONS.
KEPT_POSITIONS_59 = [
    0, 1, 4, 5, 7, 17, 20, 21, 23, 24, 25, 26, 32, 33, 36, 37, 39, 40, 41, 45,
    48, 49, 51, 52, 53, 54, 55,
]
KEPT_POSITIONS = [i for i in range(len(PROPERTY_COLUMNS)) if i not in DROPPED_POSITIONS]

PRUNED_BY_NAME = [c for c in PROPERTY_COLUMNS if c not in LOW_VALUE_COLUMNS]
PRUNED_BY_POSITION = [PROPERTY_COLUMNS[i] for i in KEPT_POSITIONS]

# Category and numeric feature columns in property table order.
CATEGORY_COLUMNS_TABLE_ORDER = [c for c in PROPERTY_COLUMNS if c in CATEGORY_COLUMNS]
NUMERIC_FEATURES_TABLE_ORDER = [c for c in PROPERTY_COLUMNS if c in NUMERIC_FEATURES]

# Header text that opens every raw export file.
PROPERTY_HEADER_FIRST_FIELD = "parcelid"

# Number of feature slots in the sparse training rows (27 property fields + month).
SPARSE_SLOTS = 28

assert len(PROPERTY_COLUMNS) == 58
assert len(LOW_VALUE_COLUMNS) == 31 and len(DROPPED_POSITIONS) == 31
assert len(PRUNED_BY_NAME) == 27 and len(PRUNED_BY_POSITION) == 27
assert len(KEPT_POSITIONS_59) == 27
