"""How many texts at a time the corpus stages hand to Python."""

import pyarrow as pa

import corpus_pipeline
from linkrec.session import BATCH_CONF, TEXT_BATCH, limit_batches


def test_stages_hand_few_texts_to_python_at_a_time(spark):
    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(batch)]})

    before = spark.conf.get(BATCH_CONF)
    try:
        docs = spark.createDataFrame([(1, "a made-up text of six words"), (2, None)], "doc_id bigint, text string")
        assert corpus_pipeline.remove_near_duplicates(spark, docs, "").count() == 2
        sizes = [r.n for r in spark.range(0, 2500, 1, 1).mapInArrow(count, "n bigint").collect()]
        assert sum(sizes) == 2500 and max(sizes) <= TEXT_BATCH
        spark.conf.set(BATCH_CONF, "50")
        limit_batches(spark)
        assert spark.conf.get(BATCH_CONF) == "50"
    finally:
        spark.conf.set(BATCH_CONF, before)
