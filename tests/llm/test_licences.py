"""Licence notices in made-up texts: wordings that the classifier hasn't learned, and ordinary sentences beside them."""

import pytest
import regex

from cohortrank.llm import licences

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
EXAMPLES = [
    (MIT_TEXT, ["mit"]), (BSD_TEXT, ["bsd"]), ("SPDX-License-Identifier: GPL-2.0", ["gpl"]), ("Our code is under the GPLv3.", ["gpl"]),
    ("The library is LGPL-3.0 licensed.", ["lgpl"]), ("It is covered by the Apache\nLicense, Version 2.0 since May.", ["apache"]),
    ("Either the Apache License, Version 2.0 or the MIT License", ["apache", "mit"]), ("SPDX-License-Identifier: MIT", ["mit"]),
    ("word " * 3000 + ". Shared under the Mozilla Public License. " + "word " * 3000, ["mpl"]),
    ("Photos: CC BY-SA 4.0", ["cc-by-sa"]), ("Photos: CC BY 4.0", ["cc-by"]), ("Data marked CC0 by its makers.", ["cc0"]),
    ("He lost his driver's license near MIT.", []), ("The general public needs no license for creative work.", []),
    ("Permission was granted to the Apache tribe.", []), ("", []), (None, []),
]
HELD_OUT = ["The package may be copied under the {} by anyone.", "Terms: {}", "We chose the {} for this project."]


@pytest.fixture(scope="module")
def trained(spark, sf001):
    return licences.train(spark.read.parquet(f"{sf001}/documents.parquet"))


def families(spark, trained, texts):
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    return [r.families for r in licences.by_document(docs, licences.notices(docs, trained)).orderBy("doc_id").collect()]


def test_notices_of_many_forms(spark, trained):
    assert families(spark, trained, [text for text, _ in EXAMPLES]) == [want for _, want in EXAMPLES]


def test_precision_and_recall_on_other_wordings(spark, trained):
    made = [(f, p.format(name)) for f, names in licences.FAMILIES.items() for name in names for p in HELD_OUT]
    got = families(spark, trained, [text for _, text in made])
    right = sum(f in found for (f, _), found in zip(made, got))
    assert right / len(made) >= 0.95 and right / sum(map(len, got)) >= 0.95


def test_every_template_holds_a_needed_word():
    needed = regex.compile(licences.NEEDED)
    assert all(needed.search(t) for known in (licences.FAMILIES, licences.SENTENCES) for texts in known.values() for t in texts)


def test_no_documents(spark, trained):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert licences.by_document(docs, licences.notices(docs, licences.train(docs))).count() == 0
