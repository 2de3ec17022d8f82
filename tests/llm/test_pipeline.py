"""The corpus pipeline takes tables with nulls, repeats, foreign columns and no rows, and its decisions take effect."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from layerline.session import stored

PROSE = {"en": "the house stands near the old river and the people of the town walk there every {} morning with their dogs",
         "de": "das Haus steht nahe am alten Fluss und die Leute der Stadt gehen dort jeden {} Morgen mit ihren Hunden"}


def stages(spark, docs):
    docs, found = docs.withColumn("n_chars", F.length("text").cast("long")), {}
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stored(stage(spark, docs, ""), "tested-stage")
        found[name] = docs
        assert name == "pack" or docs.columns == before, name
    return found


def test_stages_keep_columns_and_take_effect(spark, documents):
    draw = ["quiet", "windy", "sunny", "foggy", "rainy", "frosty"]
    rows = [(i, "\n".join(PROSE[lang].format(f"{draw[i % 6]} {i * 7919 + n}") for n in range(6)), lang, source)
            for i, (lang, source) in enumerate([("en", "a"), ("de", "b"), ("en", None), ("de", "a"), ("en", "b"), ("de", None)])]
    rows += [(20, rows[0][1], None, "b")]  # a copy
    line = " ".join(rows[2][1].split()[::-1])
    rows += [(21, line, "en", "a"), (22, line + " end", "en", "b")]  # one long line and its near copy
    rows += [(30, None, "en", "a"), (31, "", "en", "a"), (32, "12 34 !?", None, None)]
    found = stages(spark, documents(rows))
    kept = {name: sorted(r.doc_id for r in df.select("doc_id").distinct().collect()) for name, df in found.items()}
    assert not set(kept["language"]) & {30, 31, 32} and set(kept["language"]) >= {0, 1, 2, 3, 4, 5}
    assert {r.doc_id: r.lang for r in found["language"].collect()}[2] == "en"
    assert len(set(kept["line dedup"]) & {0, 20}) == len(set(kept["near dedup"]) & {21, 22}) == 1
    assert set(kept["pack"]) <= set(kept["near dedup"]) and kept["pack"]


def test_no_documents_give_no_sequences(spark, documents):
    assert stages(spark, documents([]))["pack"].count() == 0
