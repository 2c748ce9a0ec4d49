import os
import random
import re

from incident_lake.llm import license_scan

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def brute(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    places = []
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        places += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_phrases_equal_brute_force(spark, documents, tmp):
    rng = random.Random(1)
    words = "gnu general public license apache cc by mit License, MIT é-x the \x00 CC-BY 4.0\n version 2 3".split(" ")
    texts = [" ".join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(400)]
    texts += [None, "", "mit", "license", "x " * 50_000 + "MIT license", "MIT License" * 3, "Ämit licenseé mit license"]
    documents(texts).write.parquet(os.path.join(tmp, "documents.parquet"))
    rows = license_scan.document_licenses(spark, tmp).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(texts[r.doc_id]), texts[r.doc_id]
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}
    documents([]).write.mode("overwrite").parquet(os.path.join(tmp, "documents.parquet"))
    assert license_scan.document_licenses(spark, tmp).count() == 0


def test_notices_add_labels():
    index = license_scan.NoticeIndex((*license_scan.PHRASES, *license_scan.NOTICES))
    labels = lambda text: {index.notices[k].label: round(s, 2) for k, _, s in index.scan(license_scan.split_words(text))}
    assert labels("This is licensed under the GNU General Public License, version 3.") == {"gpl": 1, "gpl-3": 1}
    assert labels("Licensed under CC BY-NC 4.0.") == {"cc-by": 1, "cc-by-nc": 1}
    assert labels("Redistribution and use in source and binary forms, with or without modification") == {"bsd": 1}
    assert 0 < labels("only Apache License, Version 2.0")["apache-2.0"] < 1
    assert labels("The public has a general license by Apache; mit der Lizenz") == {}
