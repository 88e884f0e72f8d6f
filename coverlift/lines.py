"""Definitions of the six product lines, used to configure their cleaning and aggregation."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverlift.functions import products
from coverlift.functions.risk import (
    NON_TRADITIONAL_CODES,
    TERM_CODES,
    WHOLE_LIFE_CODES,
    OccupationRiskRule,
    UnderwritingRiskRule,
)
from coverlift.functions.text import slugify


@dataclass(frozen=True, eq=False)
class ProductLine:
    """Configuration for transforming a product line's raw table into features.

    Attributes:
        name: The raw table name, also used as the prefix for the line's columns.
        major_product: The line's name in the client table, as a slug.
        product_column: The raw column that identifies the sub-product.
        label_rule: Maps ``product_column`` to a label; rows without a label are dropped.
        labels: The labels that get a column, in priority order for owners with more than one.
        amounts: The monetary columns; the first is the policy size.
        flags: Maps each 0/1 column to its raw source column and derivation rule.
        risk: The rule for deriving the risk class.
        resolves_premium: Whether the premium must be resolved across multiple source systems.
        floors_premium: Whether a negative or missing premium is replaced with 0.
        riders: Maps each rider column to its rider code.
        loose_riders: Whether codes match case-insensitively and any rider, listed or not,
            marks a holding's rider data as known.
        riders_per_agreement: Whether riders apply only to rows that have an agreement id.
        third_party: The label for other carriers' products, whose amounts, flags and riders are
            unknown to the insurer.
        one_row_by: If set, deduplicate each agreement to its first row in ascending order of these columns.
        counts_products: Whether product columns hold per-agreement row counts rather than per-row indicators.
    """

    name: str
    major_product: str
    product_column: str
    label_rule: Callable[[Column], Column]
    labels: tuple[str, ...]
    amounts: tuple[str, ...]
    flags: Mapping[str, tuple[str, Callable[[Column], Column]]] = field(
        default_factory=dict
    )
    risk: UnderwritingRiskRule | OccupationRiskRule | None = None
    resolves_premium: bool = False
    floors_premium: bool = False
    riders: Mapping[str, str] = field(default_factory=dict)
    loose_riders: bool = False
    riders_per_agreement: bool = False
    third_party: str | None = None
    one_row_by: tuple[str, ...] = ()
    counts_products: bool = True

    @property
    def dataset(self) -> str:
        """The name of the cleaned table."""
        return f"{self.name}data"

    @property
    def label_column(self) -> str:
        return f"{self.name}_prod"

    @property
    def risk_column(self) -> str:
        return f"{self.name}_risk"

    @property
    def premium_column(self) -> str:
        return f"{self.name}_premium"

    @property
    def size_column(self) -> str:
        return self.amounts[0]

    @property
    def product_columns(self) -> dict[str, str]:
        """A mapping from each product column name to its label."""
        return {f"{self.label_column}_{label}": label for label in self.labels}

    def label(self) -> Column:
        """Return the sub-product label for a raw row."""
        return self.label_rule(F.col(self.product_column))


WHOLE_LIFE = ProductLine(
    name="perm",
    major_product="perm",
    product_column="prod_typ_nme",
    label_rule=products.whole_life_label,
    labels=("65", "hecv", "20_pay", "15_pay", "12_pay", "10_pay", "100"),
    amounts=("perm_face_amount", "perm_premium"),
    risk=UnderwritingRiskRule(WHOLE_LIFE_CODES),
    resolves_premium=True,
    riders={
        f"perm_rider_{code}": code
        for code in ("wp", "gir", "rtr1", "alir", "ltcr", "lisr")
    },
    loose_riders=True,
)
TERM_LIFE = ProductLine(
    name="term",
    major_product="term",
    product_column="prod_typ_cde",
    label_rule=products.term_label,
    labels=("art", "10", "15", "20", "25", "30", "3or5"),
    amounts=("term_face_amount", "term_premium"),
    flags={"term_prod_ecp": ("prod_typ_nme", products.has_ecp)},
    risk=UnderwritingRiskRule(TERM_CODES),
    resolves_premium=True,
    floors_premium=True,
    riders={"term_rider_wp": "wp"},
    loose_riders=True,
)
NON_TRADITIONAL_LIFE = ProductLine(
    name="ntl",
    major_product="ntl",
    product_column="minor_prod_cde",
    label_rule=products.non_traditional_label,
    labels=("vl_nonprop", "ul", "vl_prop"),
    amounts=("ntl_face_amount", "ntl_premium"),
    risk=UnderwritingRiskRule(NON_TRADITIONAL_CODES),
    resolves_premium=True,
    floors_premium=True,
    riders={
        "ntl_rider_dbr": "DBR",
        "ntl_rider_wmc": "VULIII WMC",
        "ntl_rider_wsp": "VULIII WSP",
    },
    riders_per_agreement=True,
    third_party="vl_nonprop",
    counts_products=False,
)
DISABILITY = ProductLine(
    name="di",
    major_product="dis_inc",
    product_column="prod_typ_nme",
    label_rule=products.disability_label,
    labels=("max", "radius"),
    amounts=("di_ben", "di_premium"),
    risk=OccupationRiskRule(),
    riders={
        "di_rider_cat": "CAT",
        "di_rider_cola": "COLA",
        "di_rider_option": "OPTION",
        "di_rider_own_occ": "OWN OCC",
        "di_rider_partial": "PARTIAL",
        "di_rider_retire": "RETIRE",
    },
    one_row_by=(
        "hldg_key",
        "issue_date",
        "di_premium",
        "di_ben",
        "prod_typ_nme",
        "occupation_class",
    ),
)
FIXED_ANNUITY = ProductLine(
    name="fa",
    major_product="fa",
    product_column="prod_typ_nme",
    label_rule=products.fixed_annuity_label,
    labels=("index", "odyssey", "retireease", "voyage"),
    amounts=("fa_init_pay",),
)
VARIABLE_ANNUITY = ProductLine(
    name="va",
    major_product="va",
    product_column="prod_typ_cde",
    label_rule=products.variable_annuity_label,
    labels=("nonprop", "prop"),
    amounts=("va_init_pay",),
    flags={"va_single_prem": ("payment_mode", products.is_single_premium)},
    third_party="nonprop",
    counts_products=False,
)

LIFE_LINES = (WHOLE_LIFE, TERM_LIFE, NON_TRADITIONAL_LIFE)
ANNUITY_LINES = (FIXED_ANNUITY, VARIABLE_ANNUITY)
ALL_LINES = (*LIFE_LINES, DISABILITY, *ANNUITY_LINES)

# Disability policies count as purchases, but their attributes are not used as owner features.
MODELLED_LINES = (*LIFE_LINES, *ANNUITY_LINES)

MAJOR_PRODUCTS = tuple(line.major_product for line in ALL_LINES)


def major_product_line() -> Column:
    """Return the product line slug for ``major_product``, or ``other`` if it is not one of the six lines."""
    product = slugify("major_product")
    return F.when(product.isin(*MAJOR_PRODUCTS), product).otherwise("other")
