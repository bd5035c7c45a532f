"""Documents with columns named like those that the operators add for their joins."""

from pyspark.sql import functions as F

from tidemark.llm import fuzzy_lines, line_frequency, mixing, simhash

NAMES = ["_id", "_lines", "_gone", "_text", "_copy", "judged_id", "judged_row", "removed", "Listed_ID", "listed_text", "chosen_id",
         "rated_id", "rated_text", "copies"]


def test_extra_columns_pass_through(spark):
    # Made-up pages, long enough to be kept.
    text = F.concat_ws(" ", *(F.sha2(F.concat(F.col("id"), F.lit(f" {at}")), 256) for at in range(30)))
    docs = spark.range(12).select(F.col("id").alias("doc_id"), text.alias("text"), F.lit("host").alias("source"),
                                  *(F.lit(name).alias(name) for name in NAMES))
    labels = spark.range(12).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    for kept in (line_frequency.keep_good_pages(docs), fuzzy_lines.drop_repeated_lines(docs), simhash.keep_one_per_group(docs)):
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.collect()))
    mixed = mixing.mix_documents(docs, labels)
    assert mixed.columns == docs.columns
    assert set(map(tuple, mixed.collect())) <= set(map(tuple, docs.collect()))
