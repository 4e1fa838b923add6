"""The chain of corpus stages on rows whose ids are missing or repeated."""

import numpy as np

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.session import stage

WORDS = "river stone cloud paper green lamp window table song bread north quiet seven metal garden".split()


def test_decisions_go_by_row_not_by_id(spark, tmp_path):
    # The insult, the addresses and all texts are made up for the test.
    rng = np.random.default_rng(11)

    def prose(n):
        return " ".join(f"{a}{b}" for a, b in zip(rng.choice(WORDS, n), rng.integers(0, 40, n)))

    toxic = [f"{prose(12)} grumpf{rng.choice(['er', 'ing', 'ish'])} {prose(12)}" for _ in range(80)]
    clean = [prose(25) for _ in range(80)]
    twice, leak, mail = prose(40), prose(40), f"{prose(20)} jo.doe@mail.example.org {prose(20)}"
    other = f"{prose(20)} al.roe@mail.example.org {prose(20)}"
    rows = [*enumerate(toxic + clean), (None, f"{prose(9)} you grumpfer"), (500, f"{prose(9)} you grumpfer"), (500, "clean " + prose(30)),
            (501, twice), (501, twice), (None, twice), (None, leak), (None, mail), (502, mail + " " + prose(60)), (502, other), (None, None)]
    tables = str(tmp_path)
    spark.createDataFrame([(i, 0, int(i < 80)) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").withColumn("score", F.lit("own"))
    for name, step in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, step(spark, docs, tables), "pipeline-test")
    left = [(r.doc_id, r.text) for r in docs.collect() if r.doc_id is None or r.doc_id >= 160]
    masked = [(i, t and t.replace("jo.doe@mail.example.org", "<email>").replace("al.roe@mail.example.org", "<email>"))
              for i, t in (rows[162], rows[163], *rows[167:])]
    assert sorted(left, key=str) == sorted(masked, key=str)
