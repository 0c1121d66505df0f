"""Dictionary encoding of long ids as integer codes, for jobs that shuffle those ids repeatedly.

The encoding preserves sort order, so codes and ids break ties the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from playstats.scratch import materialize


class DictionaryEncoder:
    """Materializes rows that are unique by `key` as a lookup `table` with a `code` column. It is never broadcast."""

    def __init__(self, df: DataFrame, key: str):
        self._key = key
        self.table = materialize(
            df.orderBy(key).withColumn("code", monotonically_increasing_id())
        )

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in `columns` with their codes. Rows with a null or unknown id are dropped."""
        return self._translate(df, columns, self._key, "code")

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        """Replace the codes in `columns` with their original ids."""
        return self._translate(df, columns, "code", self._key)

    def _translate(
        self, df: DataFrame, columns: tuple[str, ...], source_col: str, target_col: str
    ) -> DataFrame:
        for column in columns:
            lookup = (
                self.table.select(source_col, target_col)
                .toDF(column, "_translated")
                .hint("shuffle_hash")
            )
            df = (
                df.join(lookup, column)
                .withColumn(column, col("_translated"))
                .select(*df.columns)
            )
        return df


def encode_tracks(plays: DataFrame) -> tuple[DictionaryEncoder, DataFrame]:
    """Return a track encoder and the materialized user, time and encoded `track_id` of each play that has a track."""
    encoder = DictionaryEncoder(
        plays.select("track_id").dropna().distinct(), "track_id"
    )
    return encoder, materialize(
        encoder.encode(plays.select("user_id", "event_time", "track_id"), "track_id")
    )
