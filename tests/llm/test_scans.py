"""Personal data, secrets and quality against plain counts, planted cases and held-out labels."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from goaltag.llm import personal_data, quality_classifier, quality_rules, secrets, store
from tests.llm.made_up import WORD, by_id, documents, texts

# Made up for the test: no real person, card, account or key.
PERSONAL = [
    "write to ann.b@mail.example.com or 10.0.0.255, not 10.0.0.256",
    "card 4465758382889437 4465758382889437 and +1 (826) 555-4081 190.137.223.204",
    "4465 7583 8288 9437", "a@b.c_d@e.f @x.y", "1.2.3.4.5.6.7.8", "é +44 20 7946 0958.", None, "", "7" * 30_000,
]


def test_personal_data_spans(spark):
    found = by_id(personal_data.find_personal_data(documents(spark, PERSONAL)), "base_spans", "spans")
    assert found[0] == ("email:9:31,ip:35:45",) * 2
    assert found[2] == ("card:0:19",) * 2
    assert found[3] == ("email:0:5,email:5:11",) * 2
    assert found[4] == ("ip:0:7,ip:8:15",) * 2
    assert found[5] == ("phone:2:18",) * 2
    assert all(found[k] == ("", "") for k in (6, 7, 8))
    assert found[1][0] == "ip:61:76" and "card:5:21" in found[1][1]  # two numbers side by side


def test_numbers_side_by_side(spark):
    # Made-up numbers and the card numbers that payment providers publish for tests.
    rows = ["card 378282246310005 371449635398431", "card 3782 822463 10005 3714 496353 98431", "phone +44 20 7946 0958 190.137.223.204",
            "phone +33 1 23 45 67 89 4465758382889437", "card 30569309025904 6304000000000000000"]
    found = by_id(personal_data.find_personal_data(documents(spark, rows)), "spans")
    assert found == {0: ("card:5:20,card:21:36",), 1: ("card:5:22,card:23:40",), 2: ("phone:6:22,ip:23:38",),
                     3: ("phone:6:23,card:24:40",), 4: ("card:5:19,card:20:39",)}


def test_redaction_keeps_rows_and_columns(spark):
    docs = documents(spark, PERSONAL)
    clean = personal_data.redact_personal_data(docs)
    assert clean.schema == docs.schema
    found = by_id(clean, "text")
    assert found[0] == ("write to <email> or <ip>, not 10.0.0.256",) and found[6] == (None,)


# Made-up credentials; the second text is copied by three owners.
SECRETS = ["password = hunter22x", 'token: "abcdefgh"', 'token: "abcdefgh"', 'token: "abcdefgh"', "secret=abc token=abcdefgh",
           "AKIA" + "A" * 16 + " AKIA123", "x\u0001 " + "0a" * 12, "key Zx9" + "aB3" * 7, None, ""]


def test_secrets_and_their_owners(spark):
    found = by_id(secrets.find_secrets(documents(spark, SECRETS)), "base_spans", "spans", "n_live")
    assert found[0] == ("assign:0:20", "assign:0:20", 1)
    assert found[1] == found[2] == found[3] == ("assign:0:16", "assign:0:16", 0)
    assert found[4][0] == "assign:11:25"
    assert found[5][0] == "access:0:20" and found[6][0] == "hex:3:27"
    assert found[7] == ("", "key:4:28", 1)
    assert found[8] == found[9] == ("", "", 0)


def test_copied_documents_do_not_spread_their_secrets(spark):
    # Made-up keys: one in a document that two owners hold, one pasted into different texts by two owners.
    own, pasted = "Zx9" + "aB3" * 7, "Qw8" + "cD4" * 7
    found = by_id(secrets.find_secrets(documents(spark, [f"key {own}", f"key {own}", f"see {pasted}", f"try {pasted}"])),
                  "spans", "n_live")
    assert found == {0: ("key:4:28", 1), 1: ("key:4:28", 1), 2: ("", 0), 3: ("", 0)}


def test_key_with_a_late_digit(spark):
    # Made-up keys whose first digit, capital or small letter comes late.
    keys = ["aB" * 30 + "7", "z1" * 30 + "B", "B1" * 30 + "a", "aB" * 30]
    found = by_id(secrets.find_secrets(documents(spark, keys)), "spans")
    assert found == {0: ("key:0:61",), 1: ("key:0:61",), 2: ("key:0:61",), 3: ("",)}


def test_quality_counts_equal_brute_force(spark):
    docs = documents(spark)
    found = by_id(quality_rules.judge_quality(docs, docs.filter("doc_id < 30").select("doc_id")),
                  "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for k, text in enumerate(texts()):
        words = WORD.findall(text or "")
        triples = list(zip(words, words[1:], words[2:]))
        count = Counter(triples)
        again = {at + d for at, t in enumerate(triples) if count[t] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert found[k] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                            len(lines) - len(set(lines)), len(again),
                            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_quality_rules_reject_junk_and_keep_columns(spark):
    good = [" ".join(f"{w}ing" for w in "read walk talk sing think paint cook sail".split()) + f" {k} " + " ".join(
        f"calm{chr(97 + (k + j) % 26)}{chr(97 + j // 26)}" for j in range(60)) for k in range(40)]
    junk = [" ".join(f"{chr(65 + j % 26)}{chr(65 + (j * k) % 26)}$$$%%%" for j in range(80)) for k in range(1, 5)]
    docs = documents(spark, good + junk)
    kept = quality_rules.drop_low_quality(docs, docs.filter("doc_id < 20").select("doc_id"))
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == set(range(40))


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(20_001).withColumn("text", F.lit("calm words"))
    assert not quality_rules.likelihood_ratios(docs, docs.select("id")).any()  # trusted and raw text are the same


def test_classifier_on_held_out_documents(spark, data_root):
    data = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", "quality").distinct()
    right = (quality_classifier.quality_scores(spark, data).filter("held_out").join(labels, "doc_id")
             .agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0])
    assert right >= 0.95


def test_empty_tables_and_no_labels(spark):
    empty = documents(spark, [])
    none = empty.select("doc_id")
    for result in (personal_data.find_personal_data(empty), secrets.find_secrets(empty),
                   quality_rules.judge_quality(empty, none), quality_rules.drop_low_quality(empty, none)):
        assert result.count() == 0
    scored = quality_classifier.score_quality(documents(spark, ["a b", None]), none.withColumn("label", F.lit(1)))
    assert by_id(scored, "score", "predicted") == {0: (0.5, 1), 1: (0.5, 1)}


def test_only_trusted_documents_count_as_trusted(spark, monkeypatch):
    docs = documents(spark).select(F.col("doc_id").alias("id"), "text")
    trusted = docs.filter("id % 3 = 0").select("id").union(spark.createDataFrame([(None,), (3,), (-1,)], "id long"))
    expected = docs.filter("id % 3 = 0").collect()
    for bits in (store.ID_BITS, 64):  # with 64 bits every id looks trusted at first
        monkeypatch.setattr(store, "ID_BITS", bits)
        assert sorted(quality_rules._chosen(docs, trusted.filter("id IS NOT NULL")).select("id", "text").collect()) \
            == sorted(expected)
