"""Greedy approximation for the maximum coverage problem."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiretrace.operators.joins import skew_safe_join


def greedy_max_coverage(pairs: DataFrame, max_picks: int) -> DataFrame:
    """Repeatedly select the string ``option`` that covers the most uncovered ``member`` values.

    This achieves at least 63 percent of the optimal coverage (Nemhauser, Wolsey and Fisher, 1978).
    Ties go to the option that sorts first. Selection stops after ``max_picks`` or when no option
    adds coverage. Each output row has its ``pick_no``, total ``members``, marginal ``gain`` and
    cumulative ``covered`` count.

    Each iteration runs one aggregation over the distinct ``pairs``, which should be materialized.
    Only the best option is collected to the driver.
    """
    count_fields = dict.fromkeys(("members", "gain", "covered"), pa.int64())
    schema = pa.schema({"pick_no": pa.int32(), "option": pa.string(), **count_fields})
    selected, covered_count = [], 0
    for pick_no in range(1, max_picks + 1):
        covered = pairs.filter(
            F.col("option").isin([pick["option"] for pick in selected])
        )
        covered = covered.selectExpr("member", "true AS is_covered").distinct()
        options = (
            skew_safe_join(pairs, covered, "member")
            .groupBy("option")
            .agg(
                F.count("*").alias("members"),
                F.count_if(F.isnull("is_covered")).alias("gain"),
            )
        )
        if not (
            best := options.filter("gain > 0").orderBy(F.desc("gain"), "option").first()
        ):
            break
        covered_count += best.gain
        selected.append(best.asDict() | {"pick_no": pick_no, "covered": covered_count})
    return pairs.sparkSession.createDataFrame(pa.Table.from_pylist(selected, schema))
