"""The corpus operators on small made-up texts, against brute force and the libraries."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlens.llm import decontamination, language, mixing, quality, secrets, shards, simhash, token_counts, token_store, words
from marketlens.llm.common import new_folder

ODD_TEXTS = [None, "", "   ", "one", "one", "a\nb\tc", "x" * 70_000, "word " * 20_000, "🙂 日本語 ½ Ⅷ", "don't  stop<|endoftext|> now", "'S ΟΔΟΣ ͸"]
COLUMNS = "doc_id long, text string, lang string, source string, part int, score double, `key` string, size int"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Odd texts, with repeated rows, missing ids and columns named like the operators' own."""
    rows = [(i if i else None, t, None if i % 2 else "en", None if i % 3 else "web", 1, 0.5, "k", 2) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:5], COLUMNS)


def prose(word, n, seed):
    choose = random.Random(seed)
    return " ".join(choose.choice(word) for _ in range(n))


ENGLISH = "the and with house water thing other people small great street morning".split()
GERMAN = "der und mit haus wasser nicht andere leute klein straße größe morgen".split()


def test_mixed_texts_are_labelled_by_span(spark):
    rows = [(i, prose(words, 60, i), name) for i in range(20) for words, name in ((ENGLISH, "en"), (GERMAN, "de"))]
    rows += [(99, "вода дом улица утро " * 9, "ru")]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    english, german = prose(ENGLISH, 40, 77), prose(GERMAN, 60, 78)
    texts = [(1, f"{english}. {german}"), (2, "утро"), (3, "12 !?"), (4, None)]
    found = {r.doc_id: r for r in language.label_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [(s.start, s.lang) for s in found[1].lang_spans] == [(0, "en"), (len(english) + 2, "de")]
    assert [found[i].lang_pred for i in (1, 2, 3, 4)] == ["de", "ru", "und", "und"]


def test_best_path_against_all_paths():
    from itertools import product

    scores = np.random.default_rng(1).normal(size=(13, 3)).astype(np.float32)
    counts = np.array([4, 0, 6, 3])
    found, at = language.best_paths(scores, counts, 1.0), 0
    for n in counts:
        part = scores[at : at + n]

        def total(path, part=part):
            return sum(part[i, p] for i, p in enumerate(path)) - sum(a != b for a, b in zip(path, path[1:], strict=False))

        assert total(found[at : at + n]) == pytest.approx(max(map(total, product(range(3), repeat=int(n)))), abs=1e-5)
        at += n


def test_every_prefix_has_the_library_token_count():
    with open(tokenizer("byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    counter, library, choose = token_counts.PrefixCounter(definition), Tokenizer.from_str(definition), random.Random(3)
    bits = ["a", "the", " ", "  ", "\n", "'s", "'re", "''", "don't", "<|endoftext|>", "<|endo", "!!", "é", "日本", "123", "½", "🙂", " " * 9, "====", "͸"]
    for _ in range(300):
        text = "".join(choose.choices(bits, k=choose.randint(1, 8)))
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(1, len(text) + 1)]
        assert counter.prefix_counts([text])[0].tolist() == expected, text


def test_white_space_and_new_characters_are_read_as_the_library_reads_them():
    marks = ["\x1c", "\x1f", "\x85", "\u200b", "\u2003", "\u3000", "\U00016d40", "\U0010ffff", "'s", "'", "a", "B", "é", " ", "\n", "1", "½", "!", "Σ", "\u0300", "한"]
    choose = random.Random(6)
    texts = ["\x1c's", "\U00016d40's", *("".join(choose.choices(marks, k=choose.randint(1, 9))) for _ in range(3000))]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(tokenizer(name), encoding="utf-8") as file:
            definition = file.read()
        expected = [found.ids for found in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
        if name.startswith("byte"):
            counts, lengths = token_counts.PrefixCounter(definition).prefix_counts(texts)
            assert counts[np.cumsum(lengths) - 1].tolist() == [len(ids) for ids in expected]
        else:
            ids, lengths = token_store.TextEncoder(definition).encode(texts)
            assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == expected


def test_each_distinct_word_is_looked_up_once(monkeypatch):
    marks = ["'s", "'RE", "'ll", "'", "''", "a", "é", "日本", " ", "\n", "\u2003", "12", "½", "!", "\u0300", "🙂", "<", "/w>"]
    choose = random.Random(8)
    texts = ["", *("".join(choose.choices(marks, k=choose.randint(1, 12))) for _ in range(2000)), "the same words, the same words " * 50]
    with open(tokenizer("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    looked_up, look_up = [], words.WordTable.look_up
    monkeypatch.setattr(words.WordTable, "look_up", lambda table, found, *places: looked_up.append(found) or look_up(table, found, *places))
    ids, lengths = token_store.TextEncoder(definition).encode(texts)
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [found.ids for found in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    assert len(looked_up[0]) == len(set(looked_up[0]))


def test_token_counts_answer_budget_questions(spark, odd_documents):
    counted = token_counts.count_prefix_tokens(odd_documents, tokenizer("byte_bpe_50k.json"))
    column = F.col("prefix_tokens")
    rows = counted.select("text", token_counts.tokens_in(column).alias("n"), token_counts.characters_within(column, 3).alias("cut"), token_counts.tokens_in(column, 2).alias("two")).collect()
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    assert len(rows) == odd_documents.count()
    for row in rows:
        text = row.text or ""
        assert row.n == len(library.encode(text, add_special_tokens=False).ids)
        assert row.two == len(library.encode(text[:2], add_special_tokens=False).ids)
        assert len(library.encode(text[: row.cut], add_special_tokens=False).ids) <= 3


def test_token_files_round_trip(spark, odd_documents):
    folder = new_folder(spark, "test-tokens")
    token_store.write_tokens(odd_documents, tokenizer("word_bpe_49k.json"), 1, folder)
    rows = token_store.read_tokens(spark, folder).orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = sorted(((r.doc_id is not None, r.doc_id or 0, library.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in odd_documents.collect()))
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.ids) for r in rows) == expected
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]


def test_near_duplicates_against_all_pairs(spark):
    base = prose(ENGLISH + GERMAN, 400, 1).split()
    texts = [" ".join(base[:i] + ["new"] + base[i:]) for i in range(0, 400, 20)] + [prose(ENGLISH, 30, i) for i in range(30)] + [None, "", "The", "the"]
    rows = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {r.doc_id: r.component_id for r in rows} == group
    assert prints[50] == prints[51] == 0 and prints[52] == prints[53]


def test_reparameterised_benchmark_questions_are_found(spark):
    question = "Today {} has {} apples and gives {} apples to a friend before lunch, then how many are left for {} in the end?"
    documents = [(1, "We read on. " + question.format("Maria", 7, 3, "Maria") + " That was all."), (2, question.format("Maria", 7, 3, "Peter")), (3, "Apples are left for lunch."), (4, None)]
    benchmark = spark.createDataFrame([(9, question.format("Anna", 5, 2, "Anna")), (8, None), (7, "short")], "item_id int, text string")
    found = decontamination.find_benchmark_items(spark.createDataFrame(documents, "doc_id int, text string"), benchmark).collect()
    assert [(r.doc_id, r.item_id, r.reparameterised) for r in found] == [(1, 9, True)]


def held_items(spark, pairs):
    """For each item and text: coverage, and whether values differ; None if the text doesn't hold it."""
    documents = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(pairs)], "doc_id int, text string")
    benchmark = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(pairs)], "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.coverage, r.reparameterised) for r in decontamination.find_benchmark_items(documents, benchmark).collect()}
    return [found.get((i, i)) for i in range(len(pairs))]


def test_benchmark_items_that_repeat_a_template_or_a_value(spark):
    rows = "Row 1 has 5 red balls, row 2 has 7 red balls"
    fruit = "Today she buys {} apples and {} pears at the market near the old town"
    assert held_items(spark, [(rows, f"We read on. {rows}."), (fruit.format(2, 2), fruit.format(3, 5))]) == [(1, False), (1, True)]


def test_benchmark_items_whose_sentences_start_with_names(spark):
    item = "Tom has 5 apples. Tom gives 2 to Ann."
    texts = ["Mia has 7 apples. Mia gives 3 to Leo.", "We saw that Mia has 7 apples. Mia gives 3 to Leo.", "Mia has 7 apples. Eva gives 3 to Leo."]
    assert held_items(spark, [(item, text) for text in texts]) == [(1, True), (1, True), None]


def test_short_benchmark_items_and_those_full_of_values(spark):
    total = "What is the sum of 3 4 5 6 7 8 9"
    pairs = [(total, "So what is the sum of 12 and more?"), (total, f"Then: {total}?"), ("12 15 19 27 33 41", "It reads 12 15 19 27 33 41 there."), ("Name four primes", "Now name four primes."), ("Der Hund Frisst Brot Und Wurst", "Hier: Der Hund Frisst Brot Und Wurst.")]
    assert held_items(spark, pairs) == [None, (1, False), (1, False), (1, False), (1, False)]


def test_mixing_targets_and_copies(spark):
    rows = [(i, "w " * (1 + i % 50), s) for i in range(3000) for s in ("a", "b", None)] + [(9000 + i, "w", "small") for i in range(9)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string")
    mixed = mixing.mix(documents, (5.0, 2.0, 1.0))
    assert mixed.columns == documents.columns
    taken = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum(mixing.words_in(F.col("text"))).alias("n")).collect()}
    total = sum(len(text.split()) for _, text, _ in rows)
    # Weights by name: a 5, b 2, small 1, NULL 5; small stops at three times its nine words.
    level = (total - 27) / 12
    for source, target in (("a", 5 * level), ("b", 2 * level), (None, 5 * level), ("small", 27)):
        assert taken[source] == pytest.approx(target, rel=0.02)


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i % 700} " + "x" * (i % 90)) for i in range(2000)] + [(5000 + i, "a very common text") for i in range(1500)]
    found = shards.shard_documents(spark.createDataFrame(rows, "doc_id int, text string"), 4).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(found) == len(rows) and sizes.max() - sizes.min() < 0.02 * sizes.mean()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])
    split = found.groupby("text_crc32")["shard"].nunique() > 1
    assert split.mean() < 0.1


def test_quality_model_on_held_out_rows():
    choose = np.random.default_rng(2)
    features = choose.normal(size=(4000, len(quality.FEATURES)))
    # Only the two features together tell good from poor.
    good = (features[:, 0] * features[:, 1] > 0).astype(float)
    model = quality.fit(features[:3000], good[:3000])
    assert ((model.score(features[3000:]) >= 0.5) == good[3000:]).mean() > 0.9
    assert (0, 1) in model.pairs


def test_secrets_among_false_positives(spark):
    # Made up for the test: hexadecimal strings as keys, and plain numbers and addresses.
    choose = random.Random(4)
    rows = []
    for i in range(60):
        rows.append((i, f'set token = "{choose.getrandbits(160):040x}" and go', "src"))
        rows.append((100 + i, f"call {choose.randrange(10**15, 10**16)} or name{i}@mail5.example.com", "src"))
    found = secrets.find_secrets(spark.createDataFrame([*rows, (999, None, None)], "doc_id int, text string, source string")).collect()
    assert {r.doc_id for r in found} == set(range(60))


def test_every_form_of_secret_is_found(spark):
    # Keys, passwords and addresses are made up for the test.
    choose = random.Random(8)

    def drawn(n, letters="abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"):
        return "".join(choose.choices(letters, k=n))

    forms = {
        "quoted": 'then token = "{}" is set',
        "joined": "export API_KEY={} and go",
        "address": "see postgres://admin:{}@db.example.com/main now",
        "bare": "he pasted {} there",
        "short": "the password: {} works",
        "without digits": "({}), he said",
    }
    values = {"quoted": lambda: drawn(40, "0123456789abcdef"), "joined": lambda: drawn(32), "address": lambda: drawn(9) + "7!x", "bare": lambda: "ghp_" + drawn(36), "short": lambda: drawn(6) + "4$", "without digits": lambda: "AKIA" + drawn(16, "BCDFGH")}
    rows, expected = [], set()
    for i in range(60):
        for form, sentence in forms.items():
            value = values[form]()
            rows.append((len(rows), sentence.format(value), "src"))
            expected.add((rows[-1][0], value))
        others = (
            f"card {choose.randrange(10**15, 10**16)} was used",
            f"fixed in commit {drawn(40, '0123456789abcdef')} today",
            f"write to name{i}.surname@mail5.example.com",
            "enter the password: then press return",
            f"read https://example.com/2024/05/{i}/a-long-title",
        )
        for harmless in others:
            rows.append((len(rows), harmless, "src"))
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id int, text string, source string")).collect()
    assert {(r.doc_id, r.value) for r in found} == expected


def test_operators_take_odd_and_empty_tables(spark, odd_documents):
    labels = spark.createDataFrame([(1, 1, None), (2, 0, 1), (None, 1, 0)], "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, None)], "item_id long, text string")
    for documents in (odd_documents, odd_documents.where("false")):
        n = documents.count()
        assert language.label_languages(documents, language.train(documents)).count() == n
        assert simhash.near_duplicates(documents).count() == n
        assert quality.score_quality(documents, quality.train(documents, labels)).where("quality_score between 0 and 1").count() == n
        assert shards.shard_documents(documents).count() == n
        assert decontamination.without_benchmark_items(documents, benchmark).count() == n
        assert mixing.mix(documents, (1.0,)).columns == documents.columns
        assert secrets.find_secrets(documents).count() == 0
        # "   ", "" and NULL share a fingerprint, and so do the repeated rows.
        assert simhash.without_near_duplicates(documents).count() == (n and simhash.near_duplicates(documents).select("component_id").distinct().count())


