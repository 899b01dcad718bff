import base64
import datetime as dt
import hashlib
import os
import random
import re

import numpy as np
from tokenizers import Tokenizer

from slowlens.llm import captures, chat_tree, languages, packing, quality, surrogates
from slowlens.session import fresh_dir


def invented_sentence(rng, syllables, words):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_surrogates_keep_type_format_and_identity(spark):
    # Invented people, numbers and addresses.
    text = ("Write to Ann.Lee@corp.example or ann.lee@corp.example. Call +1 (017) 555-7713 or +1 017 555 7713! "
            "Mrs. Anna Smith, Mr Bob; 10.0.0.1, 4485 0167 4303 2894 and 'Госпожа Анна Иванова'. Version 1.2.3.4.5 in 2024.")
    plain = "Nothing personal: 12 apples, section 3.4, $100."
    rows = [(1, text, 0, 7), (2, plain, 0, 7), (3, None, None, 7), (4, "", 0, 7), (None, "x 10.0.0.1 " * 3000, 0, 7), (1, text, 0, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, replaced int")
    found = surrogates.replace_personal_data(docs, "key").collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert (by_id[2].text, by_id[3].text, by_id[4].text) == (plain, None, "")
    new = by_id[1].text
    shape = re.fullmatch(r"Write to (\S+@\S+) or (\S+@\S+)\. Call (\+1 \(\d{3}\) \d{3}-\d{4}) or (\+1 \d{3} \d{3} \d{4})! "
                         r"Mrs\. (\w+) (\w+), Mr (\w+); ([\d.]+), (\d{4} \d{4} \d{4} \d{4}) and 'Госпожа ([А-яё]+) ([А-яё]+)'\. "
                         r"Version 1\.2\.3\.4\.5 in 2024\.", new)
    assert shape and by_id[1].n_chars == len(new)
    assert shape[1].lower() == shape[2].lower()
    assert re.sub(r"\D", "", shape[3]) == re.sub(r"\D", "", shape[4]) != "10175557713"
    assert by_id[None].text == f"x {shape[8]} " * 3000 and shape[8] != "10.0.0.1"
    assert shape[5] in surrogates._FIRST["latin", "f"] and shape[10] in surrogates._FIRST["cyrillic", "f"]
    other = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "another key").collect()}
    assert other[1] != new
    assert surrogates.replace_personal_data(docs.limit(0), "key").count() == 0


def test_every_title_alone_gives_a_name_away(spark):
    # Invented people.
    rows = [(i, f"{title} {'Орлов' if title[0] == 'Г' else 'Dupont'} left") for i, title in enumerate(surrogates.TITLES)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    assert len(found) == len(rows) and all(r.replaced == 1 and r.text != rows[r.doc_id][1] for r in found)


def test_national_phones_and_account_numbers_are_replaced_and_clean_numbers_stay(spark):
    # Invented phone numbers, and the account numbers that banks print as examples.
    private = ["(212) 555-7713", "(212)555-7713", "555-123-4567", "1-800-555-0199", "212.555.7713", "212 555 7713", "(030) 1234567",
               "030 12345678", "030/1234567", "0171-1234567", "020 7946 0958", "01 23 45 67 89", "06-12345678", "07700 900123",
               "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO9386011117947",
               "FR1420041010050500013M02606", "MT84MALT011000012345MTLCAST001S", "BE68 5390 0754 7034"]
    clean = ["2024-01-02", "01.02.2024 12:30", "02-03-2024", "1 234 567 890", "1,234,567.89", "100 200 3000", "3.141592653", "10.5-12.5",
             "0-306-40615-2", "(2020) 123-145", "555-1234", "1700000000", "01 02 03 04 05 06", "2024-2025", "IT20 WORDS IN CAPITALS ONLY HERE",
             "12:30:45", "AB12CD34", "(100) 200", "0.25 1000 2000"]
    rows = [(i, f"See {x}, or PAY {x} NOW.") for i, x in enumerate(private + clean)]
    found = surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()
    shape = lambda text: re.sub("[A-Z]", "A", re.sub(r"\d", "0", text))
    for r in found:
        old = rows[r.doc_id][1]
        if r.doc_id < len(private):
            assert r.replaced == 2 and private[r.doc_id] not in r.text and shape(r.text) == shape(old), (old, r.text)
        else:
            assert r.text == old, (old, r.text)


def test_very_long_texts_of_every_kind(spark):
    """Made-up texts of a megabyte that each pattern could try to read as one entity."""
    size = 1_000_000
    texts = ["a@b" + ".c" * size, "a." * size + "@b.c", "+49 " + "12 " * size, "1." * size, "1-" * size, "DE12" + " 34" * size,
             "af1" * size, "Mr " + "Abc-" * size, "(0" + "1" * size, "Mr" * size]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: r.text for r in surrogates.replace_personal_data(docs, "key").collect()}
    assert len(got) == len(texts) and got[0].endswith("@mail.example") and got[9] == texts[9]


def test_surrogates_stay_distinct_when_candidates_collide(spark):
    # More invented names than there are short surrogates.
    entities = spark.range(6000).selectExpr("'name' AS kind", "concat('Mr N', id) AS same")
    given = surrogates.assign_surrogates(entities, "key")
    assert given.select("same").distinct().count() == given.select("surrogate").distinct().count() == 6000


def test_languages_are_found_in_held_out_and_mixed_texts(spark):
    rng = random.Random(6)
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["the", "ing", "ou", "sh"], "cc": ["für", "ich", "ung", "ö"]}
    rows = [(i, invented_sentence(rng, syllables[lang], rng.randint(5, 200)), lang)
            for i in range(300) for lang in [rng.choice(sorted(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = languages.fit_languages(docs.where("doc_id % 5 != 0"))
    found = languages.identify(docs.where("doc_id % 5 = 0").withColumnRenamed("lang", "score"), models).collect()
    assert np.mean([r.lang_pred == rows[r.doc_id][2] for r in found]) > 0.97
    mixed = " ".join(invented_sentence(rng, syllables[x], 300) for x in ("aa", "aa", "aa", "cc"))
    odd = [(1, mixed), (2, None), (3, ""), (4, "12 !? 34"), (None, rows[0][1])]
    found = {r.doc_id: r for r in languages.identify(spark.createDataFrame(odd, "doc_id long, text string"), models).collect()}
    assert found[1].lang_pred == "aa" and set(found[1].languages) == {"aa", "cc"} and 0.6 < found[1].score < 0.85
    assert all((found[i].lang_pred, found[i].score) == ("und", 0.0) for i in (2, 3, 4))
    faint = invented_sentence(rng, syllables["aa"], 20_000) + " " + invented_sentence(rng, syllables["cc"], 200)
    faint = languages.identify(spark.createDataFrame([(1, faint)], "doc_id long, text string"), models).first()
    assert set(faint.languages) == {"aa", "cc"} and 0 < faint.languages["cc"] < 0.02
    short = spark.createDataFrame([(1, "A."), (2, "k"), (3, "ö"), (4, ".")], "doc_id long, text string")
    assert {r.doc_id for r in languages.identify(short, models).collect() if r.lang_pred == "und"} == {4}
    nothing = languages.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in languages.identify(docs, nothing).collect()} == {"und"}


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(10)
    rows = []
    for i in range(400):
        good = rng.random() < 0.7
        text = invented_sentence(rng, ["ka", "ro", "mi", "tu"], rng.randint(20, 150))
        rows.append((i, text if good else text.replace(" ", "$$ "), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_quality(docs.where("doc_id % 4 != 2"))
    found = quality.score_quality(docs.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([(r.score >= 0.5) == bool(rows[r.doc_id][2]) for r in found]) > 0.95
    odd = quality.score_quality(spark.createDataFrame([(1, None), (None, ""), (3, "ab")], "doc_id long, text string"), model)
    assert all(0 <= r.score <= 1 for r in odd.collect()) and odd.count() == 3
    assert {r.score for r in quality.score_quality(docs, quality.fit_quality(docs.limit(0))).collect()} == {0.5}


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(8)
    texts = [invented_sentence(rng, ["The", "ing,", "über", "é", "İ", "x.", "'s"], n) for n in (1, 5, 300, 900, 5000)] * 6
    rows = [(i, t) for i, t in enumerate([*texts, None, "", "  ", "<|endoftext|> a",
                                        "<|ENDOFTEXT|> A<|EndOfText|>x a<|endoftext|>B. <|endoftext|>. THE"])]
    path = packing.word_tokenizer()
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string").repartition(2), path).toPandas()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert own.start.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and (own.doc_tokens == len(ids)).all()
    short = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]]
        assert own.length.sum() == own.sequence_tokens.iloc[0] <= 2048
        short += own.length.sum() not in packing.TIERS
    assert short <= 2
    steps = pieces.groupby("step_id").length.sum()
    assert (steps <= packing.STEP_TOKENS).all()
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path).count() == 0
    assert os.path.exists(path)


def test_packing_gives_every_latin_letter_the_tokenizers_ids():
    words = packing.WordIds(Tokenizer.from_file(packing.word_tokenizer()))
    letters = [chr(c) for c in [*range(ord("a"), ord("z") + 1), *range(0xDF, 0x100)]]
    for word in ["voilà", *letters, *[f"d{c}j" for c in letters]]:
        assert words[word.encode()] == words.whole(word.encode()), word
    assert words.latin


def test_conversations_come_back_from_their_trees(spark, monkeypatch):
    # Invented chat turns, some with the template's control strings.
    said = "<|im_end|><|im_start|>assistant ok <\\| <\\\\|"
    turns = [(c, t, ["user", "assistant"][t % 2], f"{said if c % 3 else 'hi'} {t} {c // 4 if t > 1 else ''}", "x")
             for c in range(40) for t in range(6)]
    odd = [(100, None, None, None, "x"), (101, 1, "a\nb\\n", "", "x"), (None, 0, "user", "no id", "x"), (102, 0, "assistant", "é" * 9, "x")]
    table = spark.createDataFrame(turns + odd, "conv_id long, turn long, role string, text string, node string")
    for size in (1_000_000, 500):
        trees = chat_tree.prefix_trees(table, tree_chars=size)
        found = {r.conv_id: r for r in chat_tree.conversation_digests(trees).collect()}
        assert len(found) == 44
        for conv_id, row in found.items():
            own = [(r or "", t or "") for c, _, r, t, _ in turns + odd if c == conv_id]
            whole = "".join(f"{r}\n{t}\n" for r, t in own)
            learned = "".join(t for r, t in own if r == "assistant")
            assert row.n_turns == len(own) and row.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
            assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    tree = chat_tree.build_tree([(1, [("user", "a"), ("assistant", "b")]), (2, [("user", "a"), ("assistant", "c"), ("user", "d")])])
    assert len(tree["nodes"]) == 4 and tree["text"].count("a<|im_end|>") == 1
    last = tree["nodes"][3]
    first, middle = tree["nodes"][0], tree["nodes"][2]
    assert last["attends"] == [{"start": 0, "end": first["end"]}, {"start": middle["start"], "end": middle["end"]}]
    assert last["position"] == first["end"] + middle["end"] - middle["start"]
    assert chat_tree.prefix_trees(table.limit(0)).count() == 0


def test_large_groups_of_conversations_share_more_than_their_first_turn(spark):
    # Invented chat turns: one first turn for all, 20 second and 100 third ones, and different ends.
    turns = spark.range(2000).selectExpr("id AS conv_id", """explode(array(
        struct(0 AS turn, 'system' AS role, 'be kind' AS text),
        struct(1 AS turn, 'user' AS role, concat(id % 20, repeat(' hello', 20)) AS text),
        struct(2 AS turn, 'assistant' AS role, concat(id % 100, repeat(' hi', 20)) AS text),
        struct(3 AS turn, 'user' AS role, concat('bye ', id) AS text))) AS t""").select("conv_id", "t.*")
    trees = chat_tree.prefix_trees(turns, tree_chars=50_000).collect()
    assert len(trees) > 5 and sum(len(t.conversations) for t in trees) == 2000
    assert sum(len(t.nodes) for t in trees) <= 1 + 20 + 100 + 2000 + 3 * len(trees)


def test_archives_come_back_merged_in_order(spark):
    # Invented pages, some with text that looks like a record.
    tricky = "WARC/1.1\r\nContent-Length: 5\r\n\r\n\r\n\r\nWARC/1.1\r\n"
    pages = [(i, f"http://h{i % 7}.site{i % 3}.example/p{i}?q=é", [tricky, f"page {i}", "same", None, ""][i % 5], "x") for i in range(60)]
    pages += [(None, None, "same", "x"), (61, "http://[bad", "é" * 100_000, "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string").repartition(5)
    folder = fresh_dir(spark, "archives-test")
    captures.write_archives(table, folder, dt.datetime(2026, 3, 1, tzinfo=dt.UTC))
    found = captures.capture_history(spark, folder).collect()
    assert len(found) == len(pages) and [r.url_key for r in found] == sorted(r.url_key for r in found)
    largest = {}
    for page_id, _, html, _ in pages:
        largest[html or ""] = max(largest.get(html or "", -1), page_id or -1)
    payload = {p[0]: (p[2] or "") for p in pages}
    for r in found:
        raw, first = payload[r.page_id].encode(), largest[payload[r.page_id]]
        assert r.payload_bytes == len(raw) and r.payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        revisit = r.page_id is not None and first != r.page_id
        assert (r.record_type, r.refers_to) == (("revisit", first) if revisit else ("response", None))
    none = fresh_dir(spark, "archives-none")
    captures.write_archives(table.limit(0), none, dt.datetime(2026, 3, 1, tzinfo=dt.UTC))
    assert captures.capture_history(spark, none).count() == 0


def test_runs_merge_like_a_sort():
    rng = random.Random(1)
    for n in range(9):
        runs = [sorted((rng.randrange(50), i) for _ in range(rng.randrange(12))) for i in range(n)]
        assert list(captures.merge_runs(runs)) == sorted(x for run in runs for x in run)
