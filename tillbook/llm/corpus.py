"""Reader for a corpus folder of `<table>.parquet` tables on any file system that Spark supports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col


@dataclass(frozen=True)
class Corpus:
    spark: SparkSession
    folder: str

    def _read(self, table_name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{table_name}.parquet")

    @property
    def documents(self) -> DataFrame:
        """The documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
        return self._read("documents")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: `vec_id` and `embedding`."""
        return self._read("embeddings")

    @property
    def conversations(self) -> DataFrame:
        """The conversations table, with one row per turn: `conv_id`, `turn`, `role` and `text`."""
        return self._read("conversations")

    @property
    def moderation_labels(self) -> DataFrame:
        """Annotator labels for a subset of the documents: `spam` (low quality) and `toxic`, each 0, 1 or null."""
        return self._read("labels").select(
            "doc_id", (1 - col("quality")).alias("spam"), "toxic"
        )
