"""From raw documents to training sequences.

Each stage takes the documents that the stage before kept, written as Parquet:

1. toxicity: drop documents that the severity model finds toxic;
2. quality: drop documents that the weighted rules find bad;
3. near_duplicates: keep one document of each SimHash group, and note its quality weight by the labels;
4. mixing: take every source as often as its target weight asks, preferring good documents where it takes a part;
5. packing: tokenise and pack what is left into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratum.llm import mixing, packing, quality, simhash, toxicity
from stratum.llm.vocabularies import load_vocabulary
from stratum.session import fresh_path
from stratum.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Null and empty texts are not toxic; repeated rows stay or go together."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Null and empty texts have too few words and go."""
    return quality.drop_low_quality(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeated rows count once.  The weight takes the name ``quality`` from a column that has it."""
    weights = mixing.quality_weights(read_table(spark, sf_dir, "labels"))
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2, about=weights)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A null source is a source of its own; documents taken more than once are repeated."""
    return mixing.draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row per piece of a sequence; without documents there is none."""
    return packing.pack(docs, load_vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored beside the checkpoints and read again."""
    folder = fresh_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
