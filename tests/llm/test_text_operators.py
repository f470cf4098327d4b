"""Encoding, rules, secrets, URL verdicts, mixing and the trained models."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from topicmill.llm import credentials, language, mixing, pieces, quality, rules, toxicity, urls
from topicmill.llm.corpus import read_table

TEXTS = [None, "", " \t\n", "one", "a b c d e f a b c d e f", "x\nx\n\n \nx y\nx y", "## $5 <b>|</b>\x0b\x85 é", "w " * 3000]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(i, t, "clash", "clash") for i, t in enumerate(TEXTS)] * 2
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score string")


def test_bpe_encoding_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    encoder, library = pieces.Encoder(pieces.PieceModel.load(path)), sentencepiece.SentencePieceProcessor(model_file=path)
    draw = random.Random(2)
    parts = [*"aabcdeehilnorst \n\t.,;:?'!éß日本①0123", "  ", "the ", "ing", "▁"]
    for _ in range(2000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(40)))
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == text.replace("▁", " ")


def test_unigram_encoding_has_the_best_score():
    scores = {"▁": -3.0, "a": -3.0, "b": -3.0, "ab": -4.0, "▁a": -4.5, "ba": -3.5, "bab": -9.0, "aba": -5.0}
    model = pieces.PieceModel(("<unk>", *scores), (0.0, *scores.values()), "u" + "n" * len(scores), bpe=False)
    encoder = pieces.Encoder(model)

    def best(text: str) -> float:
        return max((scores[text[:n]] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in scores), default=0.0 if not text else -1e9)

    for text in ("a", "abab", "babab", "aabbaab"):
        ids = encoder.encode(text)
        assert sum(model.scores[i] for i in ids) == pytest.approx(best("▁" + text))
        assert encoder.decode(ids) == text
    assert encoder.encode("azzb").tolist().count(0) == 1


def test_measures_equal_brute_force(odd_docs):
    for r in rules.with_measures(odd_docs).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


@pytest.mark.parametrize(("size", "junk"), [("sf0.01", 0.1), ("sf0.1", 0.05)])
def test_rules_keep_clean_documents(spark, sf001, size, junk):
    folder = os.path.join(os.path.dirname(sf001), size)
    found = rules.document_rules(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").where("not base_failed")
    shares = {r["quality"]: r["share"] for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.99 and shares[0] < junk


def test_secrets(spark):
    # made-up credentials for the test
    key = "AKIA" + "A1B2C3D4E5F6G7H8"
    texts = [None, "", f"é {key}.", "PassWord = 'abc12'", "api_key: abcdef token=12345678", "f" * 24, "f" * 23, "ſecret=abcdefgh", "-----BEGIN RSA PRIVATE KEY-----"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in credentials.with_secrets(docs).collect()}
    assert found == {0: [], 1: [], 2: [("access", 2, 22)], 3: [], 4: [("assign", 0, 15), ("assign", 16, 30)], 5: [("hex", 0, 24)],
                     6: [], 7: [], 8: [("pem", 0, 31)]}
    clean = {r["doc_id"]: r["text"] for r in credentials.without_secrets(docs).collect()}
    assert clean[0] is None and clean[2] == f"é {credentials.MASK}." and clean[4] == f"{credentials.MASK} {credentials.MASK}"


def test_private_keys_are_masked_whole(spark):
    # made-up keys for the test
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    lines = ["MIIB" + "aB3/x+Z9" * 7, "q7" * 32, "Zz09aQ=="]
    body, mask = "\n".join(lines), credentials.MASK
    cases = [
        (f"see {begin}\n{body}\n{end}\nand more", f"see {mask}\nand more"),
        (f"{begin}\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n{body}\n{end}", mask),
        (f"{begin}\nProc-Type: 4,ENCRYPTED\n\n{body}\nThe text goes on.", f"{mask}\nThe text goes on."),
        (f'"{begin}\\n' + "\\n".join(lines) + f'\\n{end}\\n"', f'"{mask}\\n"'),
        (f"{begin} {' '.join(lines)} then words", f"{mask} then words"),
        (f"{begin}\n{lines[0]}\n{begin}\n{body}\n{end}.", f"{mask}\n{mask}."),
        (f"The line {begin} opens a key.", f"The line {mask} opens a key."),
    ]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id int, text string")
    clean = {r["doc_id"]: r["text"] for r in credentials.without_secrets(docs).collect()}
    assert [clean[i] for i in range(len(cases))] == [expected for _, expected in cases]


def test_trigram_queries_admit_every_match():
    assert credentials.trigram_query("ab") is None and credentials.trigram_query("(abc|de)x") is None
    assert credentials.trigram_query("abcd?e") == "abc"
    assert credentials.trigram_query("(?i:ABC|xyz)+") == ("or", "abc", "xyz")


def test_url_verdicts(spark):
    link = '<a href="http://{}/x">'
    rows = [
        (1, "http://A.example.org/es/1?q", ""), (2, "https://example.org/en/12", None), (3, "http://b.org/x#y", link.format("GOOD.net")),
        (4, "http://z.com/de/1", ""), (5, "http://friend.net/", link.format("z.com")), (6, "http://good.net", ""),
        (7, None, "x"), (8, "mailto:x", ""), (9, "http://notorg/", ""), (9, "http://notorg/", ""),
    ]
    found = urls.judged(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(found) == len(rows)
    by_id = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found}
    assert by_id == {
        1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("example.org", "/en/12", "example.org/en/1", "block"),
        3: ("b.org", "/x", "org/", "allow"), 4: ("z.com", "/de/1", "com/de/", "block"), 5: ("friend.net", "/", None, "block"),
        6: ("good.net", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("notorg", "/", None, "allow"),
    }


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, low string, tokens long")
    found = {(r["top"], r["low"]): r["budget"] for r in mixing.leaf_budgets(leaves, ["top", "low"], {"a": 1.0, "b": 3.0}, 400, 2).collect()}
    assert found == pytest.approx({("a", "x"): 20, ("a", "y"): 80, ("b", "z"): 300})
    small = spark.createDataFrame([("a", "x", 10), ("a", "y", 15), ("b", "z", 1000)], "top string, low string, tokens long")
    found = {(r["top"], r["low"]): r["budget"] for r in mixing.leaf_budgets(small, ["top", "low"], {}, 400, 2).collect()}
    assert found == pytest.approx({("a", "x"): 20, ("a", "y"): 30, ("b", "z"): 350})


def test_mixture_meets_budgets(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else "small", "x") for i in range(900)] + [(None, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string")
    taken = mixing.mixed(docs, {"source": F.col("source")}, {"big": 1.0, "small": 1.0}, 0.9, epochs=3)
    sums = {r["source"]: (r["t"], r["e"]) for r in taken.groupBy("source").agg(F.sum("tokens").alias("t"), F.max("epoch").alias("e")).collect()}
    target = 0.9 * sum(1 + i % 7 for i in range(900)) / 2
    assert all(target <= t < target + 7 for t, _ in sums.values()) and sums["small"][1] == 1 and sums["big"][1] == 0
    per_doc = taken.groupBy("doc_id").agg(F.count("*").alias("n"), F.countDistinct("epoch").alias("e"))
    assert per_doc.where("n <> e").isEmpty()


def test_default_mixture_draws_as_many_tokens_as_there_are(spark):
    rows = [(i, "w " * (1 + i % 7), "en" if i % 3 else "de", "web") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    total = sum(1 + i % 7 for i in range(900))
    assert total <= mixing.by_form_language_source(docs).agg(F.sum("tokens")).first()[0] < total + 2 * 7


def test_models_on_held_out_documents(spark, sf001, odd_docs):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    scored = quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    toxic = toxicity.document_toxicity(spark, sf001).join(labels, "doc_id").where("held_out")
    assert toxic.where("predicted = 1 and toxic = 0").count() <= 1
    languages = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null")
    assert languages.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98
    for frame in (
        quality.with_quality(odd_docs, quality.trained_quality(docs, labels)).select("score"),
        toxicity.with_toxicity(odd_docs, toxicity.trained_toxicity(docs, labels), "score").select("score.score"),
    ):
        assert frame.where("score between 0 and 1").count() == 2 * len(TEXTS)


def test_models_without_any_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.with_quality(docs, quality.trained_quality(docs, labels)).isEmpty()
    assert toxicity.with_toxicity(docs, toxicity.trained_toxicity(docs, labels)).isEmpty()
    profiles = language.learn_profiles(docs)
    one = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    assert language.with_language(one, profiles).first()["language"]["lang_pred"] == language.UNKNOWN


def test_every_toxic_word_is_learnt(spark):
    # made-up texts for the test: each toxic word always stands beside another
    rows = [("you idiot and moron there", 1)] * 20 + [("you and he over there", 0)] * 80
    found = toxicity.toxic_stems(spark.createDataFrame(rows, "text string, label int"))
    assert {"idiot", "moron"} <= set(found) and not {"you", "and", "there"} & set(found)


def test_chain_marginals_equal_enumeration():
    import itertools

    import numpy as np

    odds, links = np.array([0.5, 3.0, 0.2, 2.0, 1.5]), np.array([[1.0, 0.3], [0.4, 2.0]])
    forward, backward = toxicity.messages(odds, np.array([4, 1]), links)
    weights = {s: np.prod([odds[i] ** s[i] for i in range(4)]) * np.prod([links[a, b] for a, b in zip(s, s[1:])]) for s in itertools.product((0, 1), repeat=4)}
    for i in range(4):
        on = sum(w for s, w in weights.items() if s[i])
        assert forward[i] * backward[i] == pytest.approx(on / (sum(weights.values()) - on))
    assert forward[4] * backward[4] == pytest.approx(1.5)


def test_toxic_words_are_learnt_from_anywhere_in_long_texts(spark):
    # made-up texts for the test: the toxic word stands after 30,000 characters
    plain = "the road goes on and on "
    rows = [(i, f"{plain * 1_300} you {'blorgface' if i % 2 else 'neighbour'} {plain}") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    model = toxicity.trained_toxicity(docs, labels)
    asked = spark.createDataFrame([(1, "he is a blorgface"), (2, "he is a neighbour")], "doc_id long, text string")
    scores = {r["doc_id"]: r["toxicity"]["score"] for r in toxicity.with_toxicity(asked, model).collect()}
    assert scores[1] > 0.5 > scores[2]


def test_long_texts_have_the_same_ngrams_in_chunks(monkeypatch):
    text = "Über  den Wolken, 12 muß -- die Freiheit\n wohl grenzenlos sein. " * 3
    whole = dict(zip(*(x.tolist() for x in language.ngrams(text)), strict=True))
    for size in (1, 2, 3, 7, len(text) - 1, len(text)):
        monkeypatch.setattr(language, "CHUNK", size)
        assert dict(zip(*(x.tolist() for x in language.ngrams(text)), strict=True)) == whole
    letters = [c if c.isalpha() else " " for c in text.lower()]
    line = f" {' '.join(''.join(letters).split())} "
    expected = Counter(c for c in line if c != " ") + Counter(line[i:i + 2] for i in range(len(line) - 1))
    expected += Counter(line[i:i + 3] for i in range(len(line) - 2) if line[i + 1] != " ")
    assert sorted(whole.values()) == sorted(expected.values())


def test_groups_of_weight_0_leave_their_share_to_others(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "top string, low string, tokens long")
    found = {(r["top"], r["low"]): r["budget"] for r in mixing.leaf_budgets(leaves, ["top", "low"], {"a/y": 0.0}, 400, 2).collect()}
    assert found == pytest.approx({("a", "x"): 20, ("a", "y"): 0, ("b", "z"): 380})


def test_mixture_takes_the_documents_its_rule_names(spark):
    """Whole epochs, then the shortest prefix of the seeded order that fills the budget, whatever the columns are called."""
    rows = [(i, "w " * (1 + i % 7), "big" if i % 3 else "small", "kept", "kept") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, end string, whole string")
    taken = mixing.mixed(docs, {"group": F.col("source")}, {}, 0.9, epochs=3)
    assert taken.columns == [*docs.columns, "group", "tokens", "epoch"] and taken.where("end <> 'kept' or whole <> 'kept'").isEmpty()
    for group in ("big", "small"):
        own = docs.where(F.col("source") == group).select(
            "doc_id", F.xxhash64(F.lit(1), "doc_id", "text").alias("place"), mixing.token_count(F.col("text")).alias("n"))
        size = own.agg(F.sum("n")).first()[0]
        budget = 0.9 * sum(1 + i % 7 for i in range(400)) / 2
        whole = int(budget // size)
        turn, order = F.xxhash64(F.lit(1), F.lit(whole).cast("long"), F.pmod("place", F.lit(mixing.BUCKETS))), F.xxhash64(F.lit(whole).cast("long"), "place")
        left, expected = budget - whole * size, Counter()
        for r in own.orderBy(turn, order, "place").collect():
            expected[r["doc_id"]] = whole + (left > 0)
            left -= r["n"]
        found = Counter(r["doc_id"] for r in taken.where(F.col("source") == group).collect())
        assert found == +expected


def test_threshold_does_not_depend_on_partitions(spark):
    scored = spark.range(200_000).select(F.lit(True).alias("edited"), (F.col("id") % 9_973 / 1_000 - 3).alias("log_ratio"))
    found = {rules.keep_threshold(scored.repartition(n)) for n in (1, 7, 64)}
    assert len(found) == 1
    assert 0 < scored.where(F.col("log_ratio") < found.pop()).count() <= 200_000 * rules.EDITED_BELOW


def test_spans_are_the_same_without_the_index(spark):
    # made-up credentials for the test
    draw = random.Random(4)
    parts = ["AKIA", "A1B2C3D4E5F6G7H8", "passWORD", " = ", "token", ":", "0123456789abcdef", "ghp_" + "a1" * 18, "é", " ", "\n", "api_key", "tok"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(12))) for _ in range(500)] + [None, "", "to", "ken=12345678"]
    import pyarrow as pa

    found = credentials.find_secrets(pa.array(["left out", *texts])[1:])
    for text, spans in zip(texts, found, strict=True):
        expected = [
            (m.start(), i, m.end()) for i, rule in enumerate(credentials.RULES)
            for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m[rule.group]) >= rule.least
        ]
        assert spans == sorted(expected)


def test_prose_between_key_lines_is_no_secret(spark):
    # a made-up text for the test
    text = "-----BEGIN PRIVATE KEY----- opens a key. Much later, after many words, -----END PRIVATE KEY----- closes it."
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    assert credentials.without_secrets(docs).first()["text"] == text.replace("-----BEGIN PRIVATE KEY-----", credentials.MASK)


def test_trust_reaches_hosts_many_links_away(spark):
    """Along a chain of 25 links, every host gets the rank of a dense computation."""
    links = spark.createDataFrame([(f"h{i:02}", f"h{i + 1:02}") for i in range(25)], "source string, target string")
    seeds = spark.createDataFrame([("h00", 1.0, 0.0), ("h25", 0.0, 1.0)], "host string, trust double, distrust double")
    found = {r["host"]: (r["trust"], r["distrust"]) for r in urls.spread(links, seeds).collect()}
    rank = [0.15 * 0.85**i for i in range(26)]
    assert [found[f"h{i:02}"][0] for i in range(26)] == pytest.approx(rank, abs=urls.TOLERANCE)
    assert [found[f"h{i:02}"][1] for i in range(26)] == pytest.approx(rank[::-1], abs=urls.TOLERANCE)
    assert all(t > 0 and d > 0 for t, d in found.values())
