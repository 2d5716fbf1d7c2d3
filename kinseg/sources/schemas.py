"""Source table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from kinseg.domain import POPULATIONS


class SourceError(Exception):
    """Raised when a source is missing, is ambiguous or does not match its schema."""


TEXT = StringType()
TIME = TimestampNTZType()
# Spark infers partitions such as stnd_ymd=2024-08-12 as dates; casting to string restores the original value.
_DAY_PARTITION = ("stnd_ymd", DateType())


def _schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


SCHEMAS = {
    "order_history": _schema(
        prnts_cstmr_id=TEXT,
        prf_ymd=TEXT,
        ntprc_amt=DecimalType(18, 2),
        series_count=LongType(),
        load_dt=TIME,
    ),
    "point_balances": _schema(
        prnts_cstmr_id=TEXT, remain_point=LongType(), stnd_mt=TEXT
    ),
    "menu_visits": _schema(
        user_seq=TEXT, menu_code=TEXT, menu_params=TEXT, reg_date=TEXT, load_dt=TIME
    ),
    "menus": _schema(menu_code=TEXT, menu_name=TEXT, menu_contents=TEXT),
    "materials": _schema(mno=TEXT, mtrl_nm=TEXT),
    "child_actions": _schema(
        member_code=TEXT,
        book_code=TEXT,
        rms_action=TEXT,
        media_fm=TEXT,
        stnd_ymd=TEXT,
        age=IntegerType(),
        age_range=TEXT,
        gender=TEXT,
        privilege_code=TEXT,
        load_dt=TIME,
    ),
    "book_catalog": _schema(
        book_cd=TEXT, book_idx=TEXT, cnts_ty_cd=TEXT, cnts_rlm_nm=TEXT
    ),
    "member_links": _schema(member_code=TEXT, customer_number=TEXT),
    "customer_versions": _schema(
        cstmr_id=TEXT,
        lgal_brthy=TEXT,
        sxdn_cd=TEXT,
        cstmr_sts_cd=TEXT,
        last_updt_dt=TIME,
    ),
    "family_contracts": _schema(
        contract_number=TEXT,
        prnts_cstmr_id=TEXT,
        chldn_cstmr_id=TEXT,
        mem_sap_code=TEXT,
        subscriber_type=TEXT,
        mem_status=TEXT,
        cntrt_sts_cd=TEXT,
        bsns_orgn_scn_cd=TEXT,
    ),
    "embeddings": _schema(
        vec_id=LongType(), embedding=ArrayType(DoubleType()), label=IntegerType()
    ),
    **{
        population.labelled_table: _schema(
            row_id=LongType(),
            **{population.id_column: TEXT},
            **dict.fromkeys(population.features, DoubleType()),
            cluster=IntegerType(),
        )
        for population in POPULATIONS
    },
}

# Roles that can be backed by a dedicated table, each mapped to its fallback table and required columns.
TABLE_ROLES = {
    "app_links": ("member_links", ("member_code", "customer_number")),
    "reader_links": ("member_links", ("member_code", "customer_number")),
    "memberships": (
        "family_contracts",
        ("prnts_cstmr_id", "subscriber_type", "mem_status"),
    ),
    "child_contracts": (
        "family_contracts",
        ("prnts_cstmr_id", "chldn_cstmr_id", "cntrt_sts_cd", "bsns_orgn_scn_cd"),
    ),
}
SCHEMAS |= {
    role: StructType([SCHEMAS[table][name] for name in names])
    for role, (table, names) in TABLE_ROLES.items()
}
# All other tables grow with the number of customers.
STATIC_TABLES = ("menus", "materials", "book_catalog")


def get_schema_ddl(table: str) -> str:
    """Return a source table's schema as a DDL string."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in SCHEMAS[table]
    )


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether the types match, allowing for warehouse differences such as type width or numeric IDs."""
    if isinstance(actual, NullType):
        return True
    match expected:
        case StringType() | IntegralType():
            return isinstance(actual, IntegralType) or actual == expected
        case DecimalType(scale=scale):
            return isinstance(actual, IntegralType) or (
                isinstance(actual, DecimalType) and actual.scale <= scale
            )
        case DoubleType():
            return isinstance(actual, NumericType)
        case TimestampNTZType():
            return isinstance(actual, TimestampNTZType | TimestampType)
        case ArrayType(elementType=element_type):
            return isinstance(actual, ArrayType) and _is_compatible_type(
                actual.elementType, element_type
            )
    return actual == expected


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns declared for ``table``, or raise a ``SourceError`` listing every mismatch.

    IDs are cast to strings before any grouping, so that all feature tables share one key type and partitioning.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors, cast_exprs = [], []
    for field in SCHEMAS[table]:
        actual = actual_types.get(field.name)
        expected = field.dataType.simpleString()
        if actual is None:
            errors.append(f"column {field.name} is missing")
        elif (
            not _is_compatible_type(actual, field.dataType)
            and (field.name, actual) != _DAY_PARTITION
        ):
            errors.append(
                f"column {field.name} is {actual.simpleString()}, not {expected}"
            )
        cast_exprs.append(f"CAST({field.name} AS {expected}) AS {field.name}")
    if errors:
        raise SourceError(
            f"{table} does not match its declared schema: {'; '.join(errors)}"
        )
    return df if df.schema == SCHEMAS[table] else df.selectExpr(*cast_exprs)
