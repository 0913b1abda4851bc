"""Languages with few documents, and license notices by their official wording; all texts are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from strata.llm.languages import predict_language, train_language_model
from strata.llm.licenses import scan_licenses


def test_a_rare_language_is_learned_in_any_order_of_rows(spark):
    rng = random.Random(2)
    letters = {"aa": "abcde ", "bb": "klmno ", "cc": "uvwxy "}
    rows = [(i, "".join(rng.choices(letters[lang], k=130)), lang) for i, lang in enumerate(["aa"] * 400 + ["bb"] * 400 + ["cc"] * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model, again = (train_language_model(d, rows_each=40, max_windows=900) for d in (docs.coalesce(1), docs.orderBy(F.desc("doc_id")).repartition(5)))
    assert model.languages == ["aa", "bb", "cc"]
    assert all((a == b).all() for a, b in zip(model.arrays(), again.arrays(), strict=True))
    found = predict_language(docs, model).select("lang", F.col("language.lang").alias("got")).collect()
    assert all(r.lang == r.got for r in found)


def test_official_notices(spark):
    notices = {
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "cc-by-nc": "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International license",
        "cc-by-sa": "Text is available under the Creative Commons Attribution-ShareAlike 3.0 License; more terms may apply",
        "cc-by-nc-sa": "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "cc0": "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this work.",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
               "the above copyright notice and this permission notice appear in all copies.",
        "": "Creative people meet in the public domain of the commons and share alike.",
    }
    docs = spark.createDataFrame(list(enumerate(notices.values())), "doc_id long, text string")
    got = {r.doc_id: ",".join(sorted({n.label for n in r.notices})) for r in scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(notices))] == list(notices)
