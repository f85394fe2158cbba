"""Dictionary-encode long, frequent strings, such as user agents, to reduce shuffle size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, desc, explode, expr, octet_length

from playmart.operators.sizing import TASK_BYTES, input_bytes
from playmart.sources.scratch import create_local_df

SAMPLE_FRACTION = 0.01
# Limit the size of the codebook, which is broadcast. Strings that are not in it are shuffled in full.
MAX_CODES, MAX_TEXT_BYTES = 4096, 4096


@dataclass(frozen=True)
class Codebook:
    """Dictionary encoding for string columns. Encoded values are equal if and only if the originals are."""

    columns: Sequence[str] = ()
    codes: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, columns: Sequence[str], min_bytes: int = TASK_BYTES
    ) -> "Codebook":
        """Build a codebook from a sample of `df`, or a no-op codebook if its input is smaller than `min_bytes`."""
        if input_bytes(df) < min_bytes:
            return cls()
        sample = df.select(*columns).sample(fraction=SAMPLE_FRACTION, seed=0)
        texts = sample.select(explode(array(*columns)).alias("text"))
        counts = (
            texts.filter(octet_length("text") <= MAX_TEXT_BYTES).groupBy("text").count()
        )
        frequent = (
            counts.filter("count > 1").orderBy(desc("count"), "text").take(MAX_CODES)
        )
        codes = [(row.text, f"{index:03x}") for index, row in enumerate(frequent)]
        return cls(
            columns,
            create_local_df(df.sparkSession, codes, "_text string, _code string"),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace strings with their codes. Strings without a code are prefixed with '=', which no code starts with."""
        return self._translate(df, "_text", "coalesce(_code, concat('=', `{}`))")

    def decode(self, df: DataFrame) -> DataFrame:
        return self._translate(
            df, "_code", "coalesce(_text, string(substr(binary(`{}`), 2)))"
        )

    def _translate(self, df: DataFrame, join_key: str, expr_template: str) -> DataFrame:
        for name in self.columns:
            joined = df.join(
                broadcast(self.codes), expr(f"`{name}` = {join_key}"), "left"
            )
            df = joined.withColumn(name, expr(expr_template.format(name))).drop(
                "_text", "_code"
            )
        return df
