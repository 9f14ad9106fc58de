"""The effect of each stage on the documents that reach it. All texts are made up for the tests."""

import os
import subprocess
import sys
import textwrap

import numpy as np

import corpus_pipeline

KEY = "Zx9Qw3Er7Ty1Ui5Op0As8Df2Gh6Jk4Lm"


def test_documents_fit_for_training(spark, tmp_path):
    random = np.random.default_rng(9)
    words = [f"word{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    texts = {i: " ".join([*random.choice(words, 60), *(["grubnak"] if i % 5 == 0 else [])]) for i in range(400)}
    texts |= {1000: texts[1] + " end", 1001: f"{texts[2][:200]} see {KEY} here", 1002: None, 1003: "", 1004: texts[3]}
    docs = [(i, t, "en", len(t or ""), "x") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, n_chars long, _dropped string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert found.keys() == {i for i in texts if i >= 1000 or i % 5} - {1000, 1004}
    assert found[1]["text"] == texts[1] and found[1]["_dropped"] == "x" and found[1002]["text"] is None
    assert found[1001]["text"].endswith("see [secret] here") and found[1001]["n_chars"] == len(found[1001]["text"])
    assert all(r["n_tokens"] <= r["bucket_tokens"] for r in found.values())
    batches = {}
    for r in found.values():
        batches.setdefault(r["batch_id"], []).append(r["bucket_tokens"])
    assert all(len(set(b)) == 1 and (len(b) == 1 or sum(b) <= 65_536) for b in batches.values())


def test_executors_need_no_library(tmp_path):
    """Only the process that starts a job can import the package here."""
    script = textwrap.dedent("""
        import sys
        sys.path.insert(0, sys.argv[1])
        from pyspark.sql import SparkSession, functions as F
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
                 .config("spark.checkpoint.dir", sys.argv[2] + "/ck").config("spark.sql.warehouse.dir", sys.argv[2] + "/wh").getOrCreate())
        spark.sparkContext.setLogLevel("ERROR")

        def importable(batches):
            import importlib.util
            for batch in batches:
                yield batch.assign(id=int(importlib.util.find_spec("searchlens") is not None))

        assert spark.range(1).mapInPandas(importable, "id long").first()["id"] == 0
        from searchlens.llm import fill_in_middle, hard_negatives, license_scan, packing, secret_scan, shingle_join, toxicity, vector_dedup, vector_search
        import numpy as np
        chain = toxicity.fit_chain(["a b", "c d"] * 9, np.array([[0, 1], [1, 0]] * 9), ("low_quality", "toxic"))
        docs = spark.createDataFrame([(i, "some words that many texts have in common " * 3) for i in range(6)], "doc_id long, text string")
        vectors = spark.createDataFrame([(i, i % 2, [1.0, i / 100]) for i in range(40)], "vec_id long, label int, embedding array<double>")
        for table in (toxicity.score_toxicity(docs, chain), toxicity.drop_toxic(docs, chain), shingle_join.keep_one_of_each(docs), secret_scan.redact_secrets(docs), packing.add_batches(docs, F.length("text")),
                      fill_in_middle.fill_in_middle(docs.withColumn("frames", fill_in_middle.text_frames(F.col("text")))),
                      license_scan.scan_licenses(docs, license_scan.train_model(["a", "b"])), vector_dedup.link_vectors(vectors),
                      vector_search.nearest_vectors(vectors, "vec_id = 1"), hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") == 1)):
            assert table.collect()
    """)
    root = os.path.dirname(os.path.abspath(corpus_pipeline.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script, root, str(tmp_path)], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-2000:]
