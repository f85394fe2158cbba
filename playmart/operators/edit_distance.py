"""Find all pairs of strings within an edit distance of two, using blocking to avoid a cross join.

Each target is split into segments. Two edits affect at most two segments, so the remaining text also appears in
the probe, shifted by at most one position. That text is the blocking key. Oversized blocks, such as titles with
the same long suffix, are refined by applying the same scheme to the two excluded segments.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein

from playmart.operators.blocking import PAIRS_PER_ROW, blocked_pairs

MAX_EDITS = 2
SEGMENTS = 5

# Length of each of the two excluded segments, relative to the same segment in the target.
_TARGET_LENGTH_DELTAS = [(0, 0)]
_PROBE_LENGTH_DELTAS = list(product((-1, 0, 1), repeat=2))


def _refine_blocks(
    df: DataFrame, text_col: str, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Block on `text_col` with each pair of segments excluded. The excluded segments become the new `text_col`."""
    splits = [
        (*segments, *deltas)
        for segments in combinations(range(SEGMENTS), 2)
        for deltas in length_deltas
    ]
    splits_sql = f"inline(array({', '.join(f'struct{split}' for split in splits)})) AS (one, two, grow_one, grow_two)"

    def substr_sql(start: str, end: str) -> str:
        return f"substr({text_col}, {start} + 1, {end} - {start})"

    key_parts = [
        substr_sql("0", "start_one"),
        substr_sql("end_one", "start_two"),
        substr_sql("end_two", "own_size"),
    ]
    return (
        df.selectExpr("*", f"length({text_col}) AS own_size")
        .selectExpr("*", splits_sql)
        .withColumn("size", expr("own_size - grow_one - grow_two"))
        .selectExpr(
            "*",
            f"size * one div {SEGMENTS} AS start_one",
            f"size * (one + 1) div {SEGMENTS} + grow_one AS end_one",
            f"size * two div {SEGMENTS} + grow_one AS start_two",
            f"size * (two + 1) div {SEGMENTS} + grow_one + grow_two AS end_two",
        )
        .filter("size >= 0 AND start_one <= end_one AND start_two <= end_two")
        .selectExpr(
            *(
                name
                for name in df.columns
                if name not in (text_col, "block", "fan_out")
            ),
            f"concat({substr_sql('start_one', 'end_one')}, {substr_sql('start_two', 'end_two')}) AS {text_col}",
            f"xxhash64(block, size, one, two, {', '.join(key_parts)}) AS block",
            f"if(size > {MAX_EDITS}, {len(splits)}, NULL) AS fan_out",
        )
    )


def edit_distance_join(
    probes: DataFrame, targets: DataFrame, pairs_per_row: float = PAIRS_PER_ROW
) -> DataFrame:
    """Return every (probe, target, distance) with a case-insensitive Levenshtein distance of at most 2.

    Each input must be a single column of distinct strings.
    """
    num_partitions = probes.sparkSession.sparkContext.defaultParallelism

    def init_blocks(df: DataFrame, side: str) -> DataFrame:
        texts = df.toDF(side).repartition(num_partitions, side)
        return texts.selectExpr(
            side,
            f"lower({side}) AS {side}_lower",
            f"lower({side}) AS {side}_rest",
            "0L AS block",
        )

    candidates = blocked_pairs(
        init_blocks(probes, "probe"),
        init_blocks(targets, "target"),
        lambda df: _refine_blocks(df, "probe_rest", _PROBE_LENGTH_DELTAS),
        lambda df: _refine_blocks(df, "target_rest", _TARGET_LENGTH_DELTAS),
        pairs_per_row,
    )
    distance = levenshtein("probe_lower", "target_lower", MAX_EDITS)
    return (
        candidates.select("probe", "target", distance.alias("distance"))
        .filter("distance >= 0")
        .distinct()
    )
