"""Reassign whole duties among peers to minimize the number of outliers.

A move is *feasible* if the recipient keeps a full rest around the duty, both people share a cohort in every
month in which its hours count, and neither ends further from the tolerance band in any of those months. It
is *improving* if one of them ends closer. The job stops only when no improving move remains.

The first pass hash-partitions each cohort into small pools and balances them greedily, all months at once;
duties near a month boundary are deferred, since moves in adjacent months could conflict. Later passes match
the remaining outliers against other pools, eventually all of them, and generate offers for any duty. Each
person accepts at most one offer per pass, which prevents conflicts. The duties table is never rewritten, and
each later pass shuffles only its participants' duties.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array_min, col, expr, least, lit

from crewbalance.analysis.fatigue import MIN_REST_MINUTES, build_duties
from crewbalance.catalog import query
from crewbalance.config import FIXED_HOURS
from crewbalance.functions.times import as_timestamp, instant
from crewbalance.kernels import balance_pool, collect_offers
from crewbalance.operators.joins import (
    join_summary,
    join_lookup,
    materialize_with_join_hint,
)
from crewbalance.plans.cohorts import load_people
from crewbalance.plans.legs import build_crew_legs, is_timed_assignment
from crewbalance.plans.roster import CREW_MONTH_KEYS
from crewbalance.sources.storage import materialize, materialize_as_table
from crewbalance.sources.tables import load_schedule

# The minimum rest allows fewer than 100 duties per crew month, so this also bounds the rows per pool.
POOL_SIZE = 96

# Initial number of pools searched per outlier, and its growth factor whenever a pass finds no moves.
POOLS_PER_OUTLIER = 8

# Gaps are measured in ticks, which represent both hundredths of an hour and minutes exactly.
TICKS_PER_HOUR = 300
TICKS_PER_MINUTE = TICKS_PER_HOUR // 60

DUTY_KEY = ["giver", "starts"]
_MOVE_SCHEMA = "giver string, starts long, holder string"


def reassign_duties(
    people: DataFrame,
    duties: DataFrame,
    limit_hours: float = FIXED_HOURS,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return one row per `build_duties` duty to reassign, with both people's gaps before and after all moves.

    `period`, `cohort` and the gaps refer to the first month in which the duty's hours count.
    """
    limit_ticks = round(limit_hours * TICKS_PER_HOUR)
    shares_in_ticks = f"transform(shares, s -> named_struct('period', s.period, 'worth', s.block_minutes * {TICKS_PER_MINUTE}))"
    duties = materialize_as_table(
        duties.withColumnRenamed("crew_id", "giver").withColumn(
            "shares", expr(shares_in_ticks)
        )
    )
    members = materialize_as_table(
        _assign_pools(people, duties, limit_ticks, pool_size)
    )
    moves = materialize_as_table(
        _balance_pools(members, duties, limit_ticks).withColumn("moved_in", lit(1))
    )

    pools_per_outlier = POOLS_PER_OUTLIER
    for pass_no in count(2):
        current_gaps = materialize_as_table(_gaps_after_moves(members, moves))
        outliers = materialize(
            current_gaps.filter(f"uneven AND abs(gap) > {limit_ticks}")
        )
        max_pools = outliers.agg(F.max("pools")).first()[0]
        if not max_pools:
            break
        participants = _assign_outliers_to_pools(
            current_gaps, outliers, pools_per_outlier, pass_no, pool_size
        )
        crew_ids = materialize_with_join_hint(participants.select("crew_id").distinct())
        offers = _generate_offers(
            participants,
            _filter_by_crew(current_gaps, "crew_id", crew_ids),
            _duties_after_moves(duties, moves, crew_ids),
            limit_ticks,
        )
        accepted = materialize(_accept_mutual_best_offers(offers))
        if not accepted.isEmpty():
            new_moves = join_summary(duties, accepted, DUTY_KEY, "inner").withColumn(
                "moved_in", lit(pass_no)
            )
            moves = materialize_as_table(
                join_summary(
                    moves, accepted.select(*DUTY_KEY), DUTY_KEY, "left_anti"
                ).unionByName(new_moves)
            )
        elif pools_per_outlier < max_pools:
            pools_per_outlier *= POOLS_PER_OUTLIER
        else:
            break
    return _describe_moves(moves, current_gaps)


@query
def duty_reassignment(spark: SparkSession, tables: str) -> DataFrame:
    """Propose duty reassignments between peers that cause no overlaps or short rests.

    Every recipient keeps eight hours of rest around the duty, and nobody ends further from the ten-hour
    band. No remaining feasible move brings an outlier closer. `moved_in` is the pass that found the move.
    """
    legs = build_crew_legs(load_schedule(spark, tables), slot_minutes=MIN_REST_MINUTES)
    return reassign_duties(
        load_people(spark, tables), build_duties(legs.filter(is_timed_assignment()))
    )


def _assign_pools(
    people: DataFrame, duties: DataFrame, limit_ticks: int, pool_size: int
) -> DataFrame:
    """Compute each crew month's gap and pool. Only duties between its cohort's `opens` and `closes` can conflict."""
    gaps = people.selectExpr(
        *CREW_MONTH_KEYS, "cohort", f"excess * {TICKS_PER_HOUR // 100} AS gap"
    )
    duty_bounds = (
        duties.selectExpr(
            "giver AS crew_id", "explode(shares.period) AS period", "starts", "ends"
        )
        .groupBy(*CREW_MONTH_KEYS)
        .agg(F.min("starts").alias("starts"), F.max("ends").alias("ends"))
    )
    cohort_stats = (
        gaps.join(duty_bounds, list(CREW_MONTH_KEYS), "left")
        .groupBy("cohort")
        .agg(
            expr(f"ceil(count(*) / {pool_size}) AS pools"),
            expr(
                f"count(*) > 1 AND count(starts) > 0 AND any(abs(gap) > {limit_ticks}) AS uneven"
            ),
            expr(f"min(starts) - {MIN_REST_MINUTES} AS opens"),
            expr(f"max(ends) + {MIN_REST_MINUTES} AS closes"),
        )
    )
    return join_summary(gaps, cohort_stats, ["cohort"]).withColumn(
        "pool", expr("pmod(xxhash64(crew_id), pools)")
    )


def _filter_by_crew(df: DataFrame, crew_col: str, crew_ids: DataFrame) -> DataFrame:
    return join_lookup(df, crew_ids.toDF(crew_col), [crew_col], "left_semi")


def _duties_after_moves(
    duties: DataFrame, moves: DataFrame, crew_ids: DataFrame
) -> DataFrame:
    """Return the duties whose `holder` is in `crew_ids` after applying `moves`."""
    moved_keys = _filter_by_crew(moves, "giver", crew_ids).select(*DUTY_KEY)
    unmoved_duties = join_summary(
        _filter_by_crew(duties, "giver", crew_ids), moved_keys, DUTY_KEY, "left_anti"
    ).withColumn("holder", col("giver"))
    return unmoved_duties.unionByName(
        _filter_by_crew(moves, "holder", crew_ids).drop("moved_in")
    )


def _gaps_after_moves(members: DataFrame, moves: DataFrame) -> DataFrame:
    """Apply `moves` to each member's `gap`, keeping the original value in `first_gap`."""
    gap_deltas = (
        moves.selectExpr("giver", "holder", "inline(shares)")
        .selectExpr(
            "period", "stack(2, giver, -worth, holder, worth) AS (crew_id, change)"
        )
        .groupBy(*CREW_MONTH_KEYS)
        .agg(F.sum("change").alias("change"))
    )
    gap_columns = {"first_gap": col("gap"), "gap": expr("gap + coalesce(change, 0)")}
    return (
        join_summary(members, gap_deltas, CREW_MONTH_KEYS)
        .withColumns(gap_columns)
        .drop("change")
    )


def _join_duties(participants: DataFrame, assigned_duties: DataFrame) -> DataFrame:
    return participants.join(
        assigned_duties, expr("crew_id = holder AND ends > opens AND starts < closes")
    )


def _balance_pools(
    members: DataFrame, duties: DataFrame, limit_ticks: int
) -> DataFrame:
    """Balance each pool and return the moved duties with their new `holder`. Only single-month duties move."""
    participants = members.filter("uneven")
    boundary_margin = least(
        col("starts") - instant("period"),
        instant(add_months("period", 1)) - col("ends"),
    )
    month_expr = (
        "if(size(array_distinct(shares.period)) = 1, shares[0].period, NULL) AS month"
    )
    assigned_duties = _join_duties(
        participants,
        duties.selectExpr(
            "giver AS holder", "starts", "ends", "legs", "block_minutes", month_expr
        ),
    )
    assigned_duties = assigned_duties.select(
        "cohort",
        "pool",
        "holder",
        "starts",
        "ends",
        "legs",
        "month",
        lit(True).alias("is_duty"),
        (col("block_minutes") * TICKS_PER_MINUTE).alias("worth"),
        ((2 * boundary_margin >= MIN_REST_MINUTES) & expr("month <=> period")).alias(
            "movable"
        ),
    )
    pool_rows = assigned_duties.unionByName(
        participants.selectExpr("cohort", "pool", "crew_id AS holder", "gap"),
        allowMissingColumns=True,
    )
    pools = pool_rows.fillna(0).fillna(False).groupBy("cohort", "pool")
    moves = pools.applyInArrow(
        lambda pool: balance_pool(pool, limit_ticks, MIN_REST_MINUTES),
        "starts long, ends long, worth long, legs long, month date, giver string, holder string",
    )
    return moves.selectExpr(
        *DUTY_KEY,
        "holder",
        "ends",
        "legs",
        f"worth DIV {TICKS_PER_MINUTE} AS block_minutes",
        "array(named_struct('period', month, 'worth', worth)) AS shares",
    )


def _assign_outliers_to_pools(
    current_gaps: DataFrame,
    outliers: DataFrame,
    reach: int,
    pass_no: int,
    pool_size: int,
) -> DataFrame:
    """Add each outlier to up to `reach` pools as a `guest`, salted into `party` batches of about `pool_size`."""
    fanout = f"least({reach}, pools)"
    batch_counts = outliers.groupBy("cohort").agg(
        expr(f"ceil(sum({fanout} / pools) / {pool_size}) AS parties")
    )
    replicated_outliers = (
        join_summary(outliers, batch_counts, ["cohort"])
        .withColumn("step", expr(f"explode(sequence(1, {fanout}))"))
        .withColumn(
            "pool", expr(f"(pmod(xxhash64({pass_no}, crew_id), pools) + step) % pools")
        )
        .selectExpr(
            *current_gaps.columns,
            "pmod(hash(crew_id), parties) AS party",
            "true AS guest",
        )
    )
    pool_members = join_summary(
        current_gaps,
        replicated_outliers.select("cohort", "pool", "party").distinct(),
        ["cohort", "pool"],
        "inner",
    )
    participants = replicated_outliers.unionByName(
        pool_members.withColumn("guest", lit(False))
    )
    grouped = participants.groupBy(
        "cohort", "pool", "party", *CREW_MONTH_KEYS, "opens", "closes"
    )
    return materialize_as_table(grouped.agg(expr("any(guest) AS guest")))


def _generate_offers(
    participants: DataFrame,
    current_gaps: DataFrame,
    assigned_duties: DataFrame,
    limit_ticks: int,
) -> DataFrame:
    group_keys = ["cohort", "pool", "party"]
    monthly_gaps = current_gaps.selectExpr(
        "crew_id", "period AS month", "cohort AS peers", "gap"
    )
    people = participants.join(monthly_gaps, "crew_id").select(
        *group_keys, "crew_id", "guest", "period", "month", "peers", "gap"
    )
    duties = _join_duties(participants, assigned_duties).select(
        *group_keys, "crew_id", *DUTY_KEY, "ends", "shares"
    )
    return (
        people.unionByName(duties, allowMissingColumns=True)
        .groupBy(*group_keys)
        .applyInArrow(
            lambda table: collect_offers(table, limit_ticks, MIN_REST_MINUTES),
            f"relief long, guest string, host string, moves array<struct<{_MOVE_SCHEMA}>>",
        )
    )


def _accept_mutual_best_offers(offers: DataFrame) -> DataFrame:
    """Return the moves of offers that rank best for both people. The globally best offer always qualifies."""
    return (
        offers.selectExpr(
            "struct(*) AS offer", "explode(array(guest, host)) AS crew_id"
        )
        .groupBy("crew_id")
        .agg(F.max("offer").alias("offer"))
        .groupBy("offer")
        .count()
        .filter("count = 2")
        .selectExpr("inline(offer.moves)")
    )


def _describe_moves(moves: DataFrame, current_gaps: DataFrame) -> DataFrame:
    def select_gaps(role: str, *extra_cols: str) -> DataFrame:
        return current_gaps.selectExpr(
            *extra_cols,
            "period",
            f"crew_id AS {role}_id",
            f"first_gap / {TICKS_PER_HOUR} AS {role}_gap_before",
            f"gap / {TICKS_PER_HOUR} AS {role}_gap_after",
        )

    return (
        moves.filter("holder != giver")
        .withColumnsRenamed({"giver": "giver_id", "holder": "taker_id"})
        .withColumn("period", array_min("shares.period"))
        .join(select_gaps("giver", "cohort"), ["giver_id", "period"])
        .join(select_gaps("taker"), ["taker_id", "period"])
        .select(
            "period",
            "cohort",
            "giver_id",
            "taker_id",
            as_timestamp("starts").alias("duty_start"),
            as_timestamp("ends").alias("duty_end"),
            "legs",
            "block_minutes",
            "moved_in",
            "giver_gap_before",
            "giver_gap_after",
            "taker_gap_before",
            "taker_gap_after",
        )
    )
