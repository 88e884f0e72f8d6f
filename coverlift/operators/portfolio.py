"""Portfolio-level metrics computed from the purchase history."""

from datetime import date
from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlift.functions.dates import day
from coverlift.lines import MAJOR_PRODUCTS
from coverlift.operators.frames import union_by_name, create_summary_df
from coverlift.operators.ordering import sort_within_groups

MONTHS_PER_WORD = 60
DAYS_PER_POLICY_YEAR = 365

FACE_BAND = """CASE
    WHEN face_amount IS NULL THEN 'unknown'
    WHEN face_amount < 100000 THEN 'small'
    WHEN face_amount < 1000000 THEN 'medium'
    ELSE 'large'
END"""


def _filter_major_products(history: DataFrame) -> DataFrame:
    return history.where(F.col("line").isin(*MAJOR_PRODUCTS))


def cross_sell_rates(owners: DataFrame) -> DataFrame:
    """For each pair of lines, count the aggregated owners who hold one but not the other, and those who buy it."""
    pairs = list(permutations(MAJOR_PRODUCTS, 2))
    counts, stack_rows = [], []
    for i, (held, offered) in enumerate(pairs):
        is_eligible = f"{held}_pur = 1 AND {offered}_pur = 0"
        counts.append(F.expr(f"count_if({is_eligible}) AS owners_{i}"))
        counts.append(
            F.expr(f"count_if({is_eligible} AND {offered} = 1) AS buyers_{i}")
        )
        stack_rows.append(f"'{held}', '{offered}', owners_{i}, buyers_{i}")
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (held_line, offered_line, owners, buyers)"
    return (
        owners.agg(*counts)
        .selectExpr(stack_expr)
        .withColumn("buyer_rate", F.try_divide("buyers", "owners"))
    )


def purchase_transitions(history: DataFrame) -> DataFrame:
    """Return the count, distinct owners and median gap in days of each line-to-line purchase transition."""
    purchases = _filter_major_products(history).select(
        "owner_ssn", "issue_date", "agreement_id", "line"
    )
    transitions = (
        sort_within_groups(purchases, ["owner_ssn"], ["issue_date", "agreement_id"])
        .with_previous("before", "line", "issue_date")
        .rows()
        .where("before IS NOT NULL")
    )
    # Count each transition by gap and by owner, so one pass yields both the median and distinct owners.
    transition_keys = ["from_line", "to_line"]
    gap_counts = (
        transitions.selectExpr(
            "before.line AS from_line",
            "line AS to_line",
            "stack(2, datediff(issue_date, before.issue_date), NULL, NULL, owner_ssn) AS (gap, owner)",
        )
        .groupBy(*transition_keys, "gap", "owner")
        .count()
        .groupBy(*transition_keys, "gap")
        .agg(
            F.expr("sum(if(gap IS NULL, 0, count)) AS steps"),
            F.count("owner").alias("owners"),
        )
    )
    # Each window partition has one row per distinct gap, so its size is bounded by the date range.
    pair_window = Window.partitionBy(*transition_keys)
    cumulative_counts = gap_counts.withColumns(
        {
            "through": F.sum("steps").over(pair_window.orderBy("gap")),
            "n": F.sum("steps").over(pair_window),
        }
    )
    median = "(min(if(2 * through >= n, gap, NULL)) + min(if(2 * through > n, gap, NULL))) / 2"
    return cumulative_counts.groupBy(*transition_keys).agg(
        F.sum("steps").alias("transitions"),
        F.sum("owners").alias("owners"),
        F.expr(median).alias("median_gap_days"),
    )


def monthly_in_force(
    history: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return exact distinct counts of in-force policies and owners per line on the first of each month.

    The months a row covers are encoded as a bitmap of a few 64-bit words. A bitwise OR merges the
    rows of a policy or owner and supports partial aggregation before the shuffle, which avoids
    exploding rows by month or sorting each owner's periods.
    """
    base_month = first_month.year * 12 + first_month.month
    num_months = last_month.year * 12 + last_month.month - base_month + 1
    word_indices = range(-(-num_months // MONTHS_PER_WORD))

    def ceil_month_index(column: str) -> str:
        return f"year({column}) * 12 + month({column}) + int(day({column}) > 1) - {base_month}"

    def mask_before(month: str, word: int) -> str:
        num_bits = (
            f"least(greatest({month} - {word * MONTHS_PER_WORD}, 0), {MONTHS_PER_WORD})"
        )
        return f"(shiftleft(1L, {num_bits}) - 1)"

    coverage_masks = [
        F.expr(
            f"bit_or({mask_before('until', word)} & ~{mask_before('since', word)}) AS word_{word}"
        )
        for word in word_indices
    ]
    mask_counts = (
        _filter_major_products(history)
        .where("term_date > issue_date")
        .selectExpr(
            "line",
            f"{ceil_month_index('issue_date')} AS since",
            f"{ceil_month_index('term_date')} AS until",
            "stack(2, agreement_id, NULL, NULL, owner_ssn) AS (policy, owner)",
        )
        .groupBy("line", "policy", "owner")
        .agg(*coverage_masks)
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(f'word_{word}' for word in word_indices)})) AS (word, bits)",
        )
        .groupBy("line", "word", "bits")
        .agg(F.count("policy").alias("policies"), F.count("owner").alias("owners"))
    )
    monthly_counts = (
        mask_counts.selectExpr(
            "*", f"explode(sequence(0, {MONTHS_PER_WORD - 1})) AS bit"
        )
        .where("getbit(bits, bit) = 1")
        .selectExpr(
            "line", f"word * {MONTHS_PER_WORD} + bit AS month_no", "policies", "owners"
        )
        .where(f"month_no < {num_months}")
    )
    zero_counts = create_summary_df(
        history.sparkSession, zip(MAJOR_PRODUCTS), "line string"
    ).selectExpr(
        "line",
        f"explode(sequence(0, {num_months - 1})) AS month_no",
        "0L AS policies",
        "0L AS owners",
    )
    month_start = F.add_months(day(first_month.replace(day=1)), F.col("month_no"))
    return (
        union_by_name([monthly_counts, zero_counts])
        .groupBy("line", month_start.alias("month_start"))
        .agg(F.sum("policies").alias("policies"), F.sum("owners").alias("owners"))
    )


def persistency_curves(history: DataFrame, observed_until: date) -> DataFrame:
    """Compute the Kaplan-Meier survival of each line's policies at the end of every policy year."""
    end_date = f"DATE '{observed_until}'"
    durations = (
        _filter_major_products(history)
        .where(f"issue_date <= {end_date} AND term_date >= issue_date")
        .groupBy(
            "line",
            F.expr(f"datediff(least(term_date, {end_date}), issue_date)").alias("days"),
        )
        .agg(
            F.count("*").alias("leaving"),
            F.expr(f"count_if(term_date <= {end_date}) AS ended"),
        )
    )
    # Each window partition has at most one row per day of the observation period.
    duration_window = Window.partitionBy("line").orderBy("days")
    year = F.expr(f"int(days DIV {DAYS_PER_POLICY_YEAR}) + 1")
    risk_table = durations.withColumns(
        {
            "at_risk": F.sum("leaving").over(
                Window.partitionBy("line").orderBy(F.desc("days"))
            ),
            "year": year,
            "year_before": F.lag(year, 1, 0).over(duration_window),
        }
    )
    # Backfill policy years with no terminations or censoring from the next observed duration.
    yearly_survival = (
        risk_table.selectExpr(
            "*", "explode(sequence(least(year_before + 1, year), year)) AS policy_year"
        )
        .withColumn("ended", F.expr("if(policy_year = year, ended, 0)"))
        .groupBy("line", "policy_year")
        .agg(
            F.max("at_risk").alias("at_risk"),
            F.sum("ended").alias("ended"),
            F.product(F.expr("1 - ended / at_risk")).alias("survival"),
        )
    )
    running_window = Window.partitionBy("line").orderBy("policy_year")
    return yearly_survival.withColumn(
        "survival", F.product("survival").over(running_window)
    )


def portfolio_totals(policies: DataFrame, agreements: DataFrame) -> DataFrame:
    """Total the count, face amount and premium of the ``policies`` in the distinct ``agreements``.

    The result is a cube over line, risk class and face amount band.
    """
    dimensions = ["line", "risk", "face_band"]
    measures = ["policies", "face_amount", "premium"]
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in measures]
    enriched = policies.withColumns(
        {
            "risk": F.expr("coalesce(risk, 'none')"),
            "face_band": F.expr(FACE_BAND),
            "policies": F.lit(1),
        }
    )
    # Pre-aggregate so the join sees only a few rows per agreement, and the cube only a few in total.
    return (
        enriched.groupBy("agreement_id", *dimensions)
        .agg(*sums)
        .join(agreements, "agreement_id", "left_semi")
        .groupBy(*dimensions)
        .agg(*sums)
        .cube(*dimensions)
        .agg(*sums)
        .fillna("all", dimensions)
    )
