"""Licence names against a plain search, and notices with small changes."""

import re

from strata.llm.license_scan import NAMED, scan_licenses


def places(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return sorted((i, label) for phrase, label in NAMED.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split())


def test_scan(spark):
    texts = [
        "Released Under The MIT License. under the mit license", "Licensed under the Apache License, Version 2.0.", "CC-BY-NC cc by ncx",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files",
        "mit mit mit under the", None, "", "é under the mit license " * 40, "GNU General Public License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, words string")
    got = {r.doc_id: r for r in scan_licenses(df).collect()}
    for i, text in enumerate(texts):
        assert sorted((p.start, p.label) for p in got[i].places if p.named) == places(text)
    assert {p.label for p in got[3].places} == {"mit"} and 0.8 <= got[3].places[0].agreement < 1
    assert {p.label for p in got[8].places} == {"gpl"} and got[5].n_words == 0
    assert [(p.label, p.agreement) for p in got[9].places] == [("mit", 0.8)]
    assert {p.label for p in scan_licenses(df.where("doc_id = 9")).first().places} == {"mit"}  # no text has the missing words
    assert scan_licenses(df.limit(0)).collect() == []
