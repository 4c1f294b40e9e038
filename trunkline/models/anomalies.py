"""Anomaly scores for each vendor trunk's traffic in 15-minute windows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, hour, try_divide

from trunkline.functions.measures import USER_SIDE_CAUSES, fact_totals
from trunkline.functions.times import (
    LOCAL_ZONE,
    from_epoch_micros,
    is_weekend,
    local_time,
)
from trunkline.operators.joins import with_attributes
from trunkline.reports.answer_ratios import gap_filled_vendor_series

# Families of ITU-T Q.850 release causes; all other causes form one more family.
CAUSE_FAMILIES = {
    "user_side": (*USER_SIDE_CAUSES, 16, 20, 21, 31),
    "no_route": (2, 3, 25, 27),
    "congestion": (34, 42, 44, 47),
    "network_fault": (38, 41, 102, 111),
}
_FAMILY_COUNTS = (*CAUSE_FAMILIES, "other_causes")
_SIGNALS = ("volume", "answer", "delay", "cause")


def unusual_traffic_scores(
    facts: DataFrame,
    release_code_dim: DataFrame,
    zone: str = LOCAL_ZONE,
    max_gap_days: int = 92,
) -> DataFrame:
    """Score each vendor trunk's 15-minute windows against that trunk's historical baseline.

    Computes z-scores, adjusted for sample size, for four signals: volume (relative to the same hour
    on weekdays or weekends), answer rate, delay and failure cause distribution. ``score`` is their
    Euclidean norm, usually below 3, and ``main_signal`` names the largest in magnitude. Windows and
    days with no traffic are scored too. Only network-wide gaps longer than ``max_gap_days`` are left
    unfilled; otherwise one row with a bad timestamp could add centuries of empty windows.
    """
    windows = _windows(facts, release_code_dim, max_gap_days)
    trunk_window = Window.partitionBy("vend_id")
    hour_of_day = hour(local_time("window_start", zone))
    seasonal_window = Window.partitionBy(
        "vend_id", is_weekend("window_start", zone), hour_of_day
    )

    def smoothed_rate(numerator_col: str, denominator_col: str) -> Column:
        """Return the trunk's historical rate, with additive smoothing to avoid 0 and 1."""
        return (F.sum(numerator_col).over(trunk_window) + 0.5) / (
            F.sum(denominator_col).over(trunk_window) + 1
        )

    def mean_per_timed_call(col_name: str) -> Column:
        return try_divide(
            F.sum(col_name).over(trunk_window), F.sum("timed").over(trunk_window)
        )

    baselines = windows.withColumns(
        {
            "expected_seizures": avg("seizures").over(seasonal_window),
            "answer_share": smoothed_rate("answers", "seizures"),
            "delay_mean": mean_per_timed_call("log_delay"),
            "delay_variance": mean_per_timed_call("log_delay_squared")
            - mean_per_timed_call("log_delay") ** 2,
            **{
                f"expected_{name}": col("failures") * smoothed_rate(name, "failures")
                for name in _FAMILY_COUNTS
            },
        }
    )
    magnitudes = ", ".join(
        f"named_struct('size', abs({name}_z), 'signal', '{name}')" for name in _SIGNALS
    )
    return baselines.selectExpr(
        "vend_id", "window_start", "seizures", "expected_seizures", *_z_scores()
    ).selectExpr(
        "*",
        f"sqrt({' + '.join(f'pow({name}_z, 2)' for name in _SIGNALS)}) AS score",
        f"greatest({magnitudes}).signal AS main_signal",
    )


def _windows(
    facts: DataFrame, release_code_dim: DataFrame, max_gap_days: int
) -> DataFrame:
    """Aggregate per vendor trunk into gap-filled 15-minute windows, from the first seizure to the last."""
    causes = release_code_dim.selectExpr(
        "rel_code_id AS vend_rel_id", "release_code_number AS cause"
    )
    attempts = with_attributes(facts, causes, "vend_rel_id", "cause")
    series = gap_filled_vendor_series(
        attempts.withColumn(
            "log_pdd", expr("IF(early_event = 0 AND e_pdd > 0, ln(e_pdd), NULL)")
        ),
        *fact_totals("seizures", "answers"),
        expr("count(log_pdd) AS timed"),
        expr("sum(log_pdd) AS log_delay"),
        expr("sum(log_pdd * log_pdd) AS log_delay_squared"),
        *(
            expr(f"count_if(connected <> 1 AND cause IN {codes}) AS {name}")
            for name, codes in CAUSE_FAMILIES.items()
        ),
        silent_days=max_gap_days,
    )
    time_range = (
        series.filter("seizures > 0")
        .selectExpr("struct(min(quarter) AS first, max(quarter) AS last)")
        .scalar()
    )
    return series.filter(
        col("quarter").between(time_range["first"], time_range["last"])
    ).withColumns(
        {
            "window_start": from_epoch_micros("quarter"),
            "failures": expr("seizures - answers"),
            "other_causes": expr(f"seizures - answers - {' - '.join(CAUSE_FAMILIES)}"),
        }
    )


def _z_scores() -> list[str]:
    """Build z-score SQL expressions. Anscombe and Freeman-Tukey transforms stabilise variance for small counts."""
    arcsine_answer_rate = (
        "asin(sqrt((answers + 0.75 * answer_share) / (seizures + 0.75)))"
    )
    chi_squared = " + ".join(
        f"pow(sqrt({name}) + sqrt({name} + 1) - sqrt(4 * expected_{name} + 1), 2)"
        for name in _FAMILY_COUNTS
    )
    degrees_of_freedom = len(_FAMILY_COUNTS) - 1
    return [
        "2 * (sqrt(seizures + 0.375) - sqrt(expected_seizures + 0.375)) AS volume_z",
        f"2 * sqrt(seizures) * ({arcsine_answer_rate} - asin(sqrt(answer_share))) AS answer_z",
        """IF(timed > 0 AND delay_variance > 1e-9,
              (log_delay - timed * delay_mean) / sqrt(timed * delay_variance), 0) AS delay_z""",
        f"greatest(sqrt(2 * ({chi_squared})) - sqrt({2 * degrees_of_freedom - 1}), 0) AS cause_z",
    ]
