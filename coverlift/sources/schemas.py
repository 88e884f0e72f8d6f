"""Declared schemas for the raw extracts and the output datasets."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    data_type.simpleString(): data_type
    for data_type in (
        BooleanType(),
        DateType(),
        DoubleType(),
        IntegerType(),
        LongType(),
        StringType(),
        TimestampNTZType(),
    )
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def parse_schema(ddl: str) -> StructType:
    """Parse a flat ``name type, name type`` DDL string without an active SparkSession."""
    pairs = (column.split() for column in ddl.split(","))
    return StructType(
        [StructField(name, _TYPES[type_name]) for name, type_name in pairs]
    )


def require_columns(name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` if an expected column is missing, ignoring case. Extra columns are allowed."""
    actual_columns = {column.lower() for column in actual.names}
    if missing := [
        column for column in expected.names if column.lower() not in actual_columns
    ]:
        raise SchemaError(f"{name}: {', '.join(missing)} missing")


def require_types(name: str, actual: StructType, expected: StructType) -> None:
    """Raise `SchemaError` unless every expected column is present with exactly the expected type."""
    actual_types = {column.name: column.dataType.simpleString() for column in actual}
    mismatches = [
        f"{column.name} should be {expected_type} but is {actual_types.get(column.name, 'missing')}"
        for column in expected
        if actual_types.get(column.name)
        != (expected_type := column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")


def conform_to_schema(name: str, df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` from a query result and cast them to their declared types.

    Databases have their own numeric types and may return dates where strings are declared; these
    are cast. A missing column, or a string where a number is declared, raises `SchemaError`.
    """
    require_columns(name, df.schema, schema)
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaError(f"{name}: {error.getMessage()}") from error


_DEMOGRAPHICS = """
    agreement_id bigint, major_product string, policy_status string, status_rsn string,
    issue_date string, term_date string, begin_dt string, owner_id bigint, insured_id bigint,
    owner_dob string, insured_dob string, owner_gender string, owner_ssn string, owner_zip string
"""
_POLICY = "agreement_id bigint, hldg_key string, issue_date string"
_LIFE = f"""
    {_POLICY}, risk string, premium string, prem_hist string, prem_sparc string, prem_siera string
"""
_ANNUITY = f"{_POLICY}, premium string, accum_val_net_prem_amt string"

# The ten source tables in the policy warehouse.
SOURCE_SCHEMAS = {
    "demographics": parse_schema(_DEMOGRAPHICS),
    "zipincome": parse_schema("zip bigint, median_income double"),
    "fp_client": parse_schema("hashed_gov_id string, first_plan string"),
    "riders": parse_schema("hldg_key string, prod_cd string"),
    "perm": parse_schema(f"{_LIFE}, perm_face_amount string, prod_typ_nme string"),
    "term": parse_schema(
        f"{_LIFE}, term_face_amount string, prod_typ_cde string, prod_typ_nme string"
    ),
    "ntl": parse_schema(f"{_LIFE}, ntl_face_amount string, minor_prod_cde string"),
    "di": parse_schema(
        f"{_POLICY}, di_premium string, di_ben string, prod_typ_nme string, occupation_class string"
    ),
    "fa": parse_schema(f"{_ANNUITY}, fa_init_pay string, prod_typ_nme string"),
    "va": parse_schema(
        f"{_ANNUITY}, va_init_pay string, prod_typ_cde string, payment_mode string"
    ),
}

# CDC feed for demographics: the operation and its timestamps, followed by the row's after-image.
POLICY_CHANGES = parse_schema(f"""
    change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz,
    {_DEMOGRAPHICS}
""")

RAW_SCHEMAS = SOURCE_SCHEMAS | {"policy_changes": POLICY_CHANGES}

# Result schemas of the stored extract queries.
LANDING_SCHEMAS = SOURCE_SCHEMAS | {
    "zipincome": parse_schema("owner_zip bigint, zip_income double")
}

CLIENT = parse_schema("""
    agreement_id bigint, major_product string, policy_status string, status_rsn string,
    term_date date, issue_date date, owner_id bigint, owner_dob date, owner_gender string,
    owner_ssn string, owner_zip string, self_insured int, age_diff double, zip_income double
""")

MODEL_DATA = parse_schema("""
    owner_ssn string, target int,
    zip_income double, age int, client_years double, recent_purchase double, fp_client int,
    term_rider_wp int, term_prod_ecp int,
    term_face_amount double, term_premium double, term_risk string, term_prod string,
    perm_rider_wp int, perm_rider_gir int, perm_rider_rtr1 int, perm_rider_alir int,
    perm_rider_lisr int,
    perm_face_amount double, perm_premium double, perm_risk string, perm_prod string,
    ntl_rider_dbr int, ntl_rider_wmc int, ntl_rider_wsp int,
    ntl_face_amount double, ntl_premium double, ntl_risk string, ntl_prod string,
    fa_init_pay double, fa_prod string,
    va_init_pay double, va_single_prem int, va_prod string
""")

# Datasets written by a processing run, in build order.
DATASET_SCHEMAS = {
    "client": CLIENT,
    "permdata": parse_schema("""
        agreement_id bigint, perm_face_amount double, perm_premium double, perm_risk string,
        perm_rider_wp int, perm_rider_gir int, perm_rider_rtr1 int, perm_rider_alir int,
        perm_rider_ltcr int, perm_rider_lisr int,
        perm_prod_65 int, perm_prod_hecv int, perm_prod_20_pay int, perm_prod_15_pay int,
        perm_prod_12_pay int, perm_prod_10_pay int, perm_prod_100 int
    """),
    "termdata": parse_schema("""
        agreement_id bigint, term_face_amount double, term_premium double, term_risk string,
        term_rider_wp int, term_prod_ecp int,
        term_prod_art int, term_prod_10 int, term_prod_15 int, term_prod_20 int, term_prod_25 int,
        term_prod_30 int, term_prod_3or5 int
    """),
    "ntldata": parse_schema("""
        agreement_id bigint, ntl_face_amount double, ntl_premium double, ntl_risk string,
        ntl_rider_dbr int, ntl_rider_wmc int, ntl_rider_wsp int,
        ntl_prod_vl_nonprop int, ntl_prod_vl_prop int, ntl_prod_ul int
    """),
    "didata": parse_schema("""
        agreement_id bigint, di_risk string, di_premium double, di_ben double,
        di_rider_cat int, di_rider_cola int, di_rider_option int, di_rider_own_occ int,
        di_rider_partial int, di_rider_retire int,
        di_prod_max int, di_prod_radius int
    """),
    "fadata": parse_schema("""
        agreement_id bigint, fa_init_pay double,
        fa_prod_index int, fa_prod_odyssey int, fa_prod_retireease int, fa_prod_voyage int
    """),
    "vadata": parse_schema("""
        agreement_id bigint, va_init_pay double, va_single_prem int,
        va_prod_prop int, va_prod_nonprop int
    """),
    "model_data": MODEL_DATA,
}
