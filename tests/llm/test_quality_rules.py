import random
import re
from collections import Counter

from incident_lake.llm import quality_rules

SPACE = "[\x20\x09-\x0d]+"


def brute_measures(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.sub(SPACE, "", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)


def test_measures_equal_a_plain_count(documents):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b", "a a a a a", "x y z x y z", "é ü #tag <b>\n\n#tag\n#tag", "a\n b\na\n b"]
    for size in (5, 60, 3000):
        texts += ["".join(rng.choice(["a", "b", "cd", "é"]) + rng.choice([" ", "\n", "  ", "\x0b"]) for _ in range(size)) for _ in range(4)]
        texts += [" ".join(str(rng.randrange(40)) for _ in range(size)) for _ in range(4)]
    rows = {r.doc_id: r for r in quality_rules.judge_documents(documents(texts)).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_measures(text), i
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)


def prose(i, n=80):
    return " ".join(f"w{i}x{k}".translate(str.maketrans("0123456789", "abcdefghij")) for k in range(n))


def test_boilerplate_goes_and_depleted_documents_are_rejected(documents):
    menu = "Home | News | Contact " + "and all the other pages " * 3
    rows = [(f"{menu}\n{prose(i)}", "en", "a") for i in range(6)]
    rows += [(f"{menu.upper()} \n" + prose(99, 70), "en", "b")]  # another host: the line is rare there
    longer = "\n".join([" ".join(f"word{c}{d}" for c in "abcdefgh" for d in "abcdefgh")] * 1)
    rows += [(f"{longer}\n{prose(50 + i, 5)}", "en", "a") for i in range(6)]
    docs = documents(rows)
    verdict = {r.doc_id: r for r in quality_rules.judge_documents(docs, max_texts=5).collect()}
    assert all(verdict[i].kept and verdict[i].n_lost > 0 for i in range(6))
    assert verdict[6].kept and verdict[6].n_lost == 0
    assert not any(verdict[i].kept or verdict[i].base_failed for i in range(7, 13))
    clean = {r.doc_id: r for r in quality_rules.clean_documents(docs, max_texts=5).collect()}
    assert set(clean) == set(range(7))
    assert clean[0].text == prose(0) and clean[0].n_chars == len(prose(0))
    assert clean[6].text == rows[6][0]


def test_menus_of_a_small_host_go(documents):
    menu = "Home | News | Contact"
    docs = documents([f"{menu}\n{prose(i)}" for i in range(30)])
    assert {r.text for r in quality_rules.clean_documents(docs).collect()} == {prose(i) for i in range(30)}


def test_copies_of_one_text_are_not_boilerplate(documents):
    docs = documents([prose(1)] * 20)
    assert all(r.kept for r in quality_rules.judge_documents(docs, max_texts=5).collect())


def test_near_copies_leave_a_document(documents):
    lines = [prose(i, 12) for i in range(12)]
    copies = ["\n".join([*lines[: i % 12], prose(100 + i, 12), *lines[i % 12 + 1 :]]) for i in range(400)]
    docs = documents(copies)
    assert {r.text for r in quality_rules.clean_documents(docs).collect()} == set(copies)


def test_the_limit_grows_with_the_host(documents):
    """Over a hundred texts hold the line each time, but only a tenth of the host's are many."""
    for every, lost in ((50, False), (10, True)):
        texts = [f"{prose(i, 60)}\nRead more about this" if i % every == 0 else prose(i, 60) for i in range(6000)]
        found = quality_rules.judge_documents(documents(texts)).where("n_lost > 0").count()
        assert found == (6000 // every if lost else 0)


def test_repeated_ids_null_hosts_extra_columns_and_empty_tables(documents):
    from pyspark.sql import functions as F

    docs = documents([(prose(1), None, None), (None, None, None), ("", None, "a")])
    docs = docs.unionAll(docs).withColumn("n_words", F.lit("own")).withColumn("lines", F.lit(1))
    assert quality_rules.judge_documents(docs).count() == 6
    kept = quality_rules.clean_documents(docs)
    assert kept.columns == docs.columns and [r.n_words for r in kept.collect()] == ["own", "own"]
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0
    assert quality_rules.clean_documents(docs.limit(0)).count() == 0


def test_filters_on_measures_keep_long_texts_linear(documents):
    """Splitting a text again for each of its words would take minutes here."""
    docs = documents(["a b c " * 60_000])
    found = quality_rules.judge_documents(docs).where("n_repeat_words > 5 and n_words > 5")
    assert found.count() == 1 and quality_rules.clean_documents(docs).count() == 0
