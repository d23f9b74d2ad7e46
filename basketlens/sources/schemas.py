"""Schemas for the input tables and file exports.

Codes are strings to preserve leading zeros. Timestamps are local time, without a time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_STRING = StringType()
_ID = LongType()
_DATE = DateType()
_TIMESTAMP_NTZ = TimestampNTZType()
_MONEY = DecimalType(12, 2)
_RATING = DecimalType(3, 2)


class SchemaMismatchError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


INPUTS = {
    "till_lines": _build_schema(
        ticket_id=_ID,
        store_code=_STRING,
        territory_code=_STRING,
        city_code=_STRING,
        trxn_time=_TIMESTAMP_NTZ,
        trxn_date=_DATE,
        year_key=_STRING,
        month_key=_STRING,
        date_key=_STRING,
        item_id=_ID,
        sub_id=_STRING,
        dept_code=_STRING,
        family_code=_STRING,
        member_card=_STRING,
        member_account=_ID,
        bp_flag=_STRING,
        pos_group=IntegerType(),
        selling_price=_MONEY,
        sales_qty=DecimalType(12, 3),
        coupon_disc=_MONEY,
        promo_disc=_MONEY,
        mpsp_disc=_MONEY,
        ext_amt=_MONEY,
        sales_amt=_MONEY,
        load_time=_TIMESTAMP_NTZ,
    ),
    "dashboard_fact": _build_schema(
        card_account=_STRING,
        brandname=_STRING,
        store_code=_STRING,
        territoryname=_STRING,
        categoryname=_STRING,
        ticket_date=_DATE,
        load_date=_DATE,
    ),
    "item_master": _build_schema(
        itmitmid=_ID,
        itmlbrand=_STRING,
        itmebrand=_STRING,
        itmldesc=_STRING,
        itmdpcd=_STRING,
        itmitmcd=_STRING,
    ),
    "family_source": _build_schema(
        mstdpcd=_STRING, mstmscd=_STRING, mstedesc=_STRING, mstldesc=_STRING
    ),
    "dept_history": _build_schema(
        dept_id=_STRING,
        dept_cd=_STRING,
        dept_nm_lcl=_STRING,
        dept_nm_en=_STRING,
        div_id=_STRING,
        date_key=_STRING,
    ),
    "store_master": _build_schema(stostocd=_STRING, stoformat=_STRING),
    "anchor_pairs": _build_schema(axis=_STRING, low_word=_STRING, high_word=_STRING),
    "brand_ratings": _build_schema(brand_family=_STRING, rating=_RATING),
    "family_ratings": _build_schema(family_chn_name=_STRING, rating=_RATING),
    "report_periods": _build_schema(
        period_type=_STRING, date_start=_DATE, date_end=_DATE
    ),
    "embeddings": _build_schema(vec_id=_ID, embedding=ArrayType(FloatType())),
}

ITEM_DETAIL = _build_schema(
    item_id=_ID,
    item_brand=_STRING,
    itmldesc=_STRING,
    family_code=_STRING,
    family_chn_name=_STRING,
    induced_brand=_STRING,
    listed_brand_family=_STRING,
    brand_family=_STRING,
)

CUSTOMER_VALUE = _build_schema(
    member_card=_STRING,
    city_code=_STRING,
    store_code=_STRING,
    value_f=DoubleType(),
    value_d=DoubleType(),
    value_p=DoubleType(),
    ticket_num=IntegerType(),
)


def enforce_schema(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> DataFrame:
    """Validate ``df`` and select the expected columns in schema order, dropping any others.

    Raises:
        SchemaMismatchError: Lists every column that is missing or has the wrong type. Spark
            would otherwise silently fill a missing column with nulls.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in df.schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(*expected_schema.names)
