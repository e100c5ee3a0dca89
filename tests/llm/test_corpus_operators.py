"""Corpus operators against brute force, exact round trips and held-out rows.

All texts, chat turns and URLs here are made up for the tests.
"""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from skillscope.llm import (
    byte_bpe, chat_format, decontaminate, language_id, license_scan, quality_classifier, quality_rules, shingle_join, suffix_dedup, tables, url_rules,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, component string, row int"  # with extra columns whose names clash


def random_words(rng, n, size=400):
    return [f"w{rng.randrange(size)}x" for _ in range(n)]


def odd_texts():
    """Null, empty, blank and tiny texts, repeated ones, repeated ids, a long one and near copies."""
    rng = random.Random(5)
    base = random_words(rng, 120)
    texts = [None, "", " \n\t", "one", "One", "one two three", "éé \U0001f600 " * 30, "a" * 300, "x " * 400]
    texts += [" ".join(base), " ".join(base), " ".join(base).upper(), " ".join(random_words(rng, 9000, 3000))]
    for changes in range(1, 14):
        copy = list(base)
        for at in rng.sample(range(len(copy)), changes):
            copy[at] = f"changed{rng.randrange(99)}"
        texts.append(" ".join(copy))
    texts += [" ".join(random_words(rng, 40)) + "\nA line that many documents share, word for word, without end.\n" + " ".join(random_words(rng, 30)) for _ in range(12)]
    return [(i if i != 7 else 6, t, "mine", 1) for i, t in enumerate(texts)]


def frame(spark, rows, schema=DOCS):
    return spark.createDataFrame(rows, schema)


def test_similar_documents_are_grouped_like_brute_force(spark):
    rows = odd_texts()
    sets = []
    for doc_id, text, *_ in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = {r[0]: r[0] for r in rows}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(rows[i][0]), root(rows[j][0])))
                parent[high] = low
    want = sorted((r[0], len(s), root(r[0])) for r, s in zip(rows, sets))
    docs = frame(spark, rows)
    for block_bytes in (shingle_join.BLOCK_BYTES, 4000):  # in one task, and dealt into blocks
        assert sorted(map(tuple, shingle_join.join_similar(docs, block_bytes=block_bytes).collect())) == want


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 7, 8, 12, 15, 16, 31, 40, 64, 100, 127, 300])
def test_similar_sets_always_share_enough_keys(size):
    rng = np.random.default_rng(size)
    for trial in range(40):
        a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
        for drop in range(size // 7 + 2):
            for add in range(size // 4 + 2 if size < 20 else 2):
                b = np.unique(np.concatenate((a[drop:], rng.integers(0, 2**63, add).astype(np.uint64))))
                both = len(np.intersect1d(a, b))
                if not len(b) or 100 * both < 75 * (len(a) + len(b) - both):
                    continue
                common = np.sort(rng.choice(a, rng.integers(0, len(a) + 1), replace=False))  # even if all are common
                left, right = ({kind: (least, set(keys.tolist())) for kind, least, keys in shingle_join.index_keys(s, common)} for s in (a, b))
                shared = [len(left[k][1] & right[k][1]) >= max(left[k][0], right[k][0]) for k in left.keys() & right.keys()]
                assert any(shared), (size, trial, drop, add)


def test_connected_components(spark):
    edges = [(i + 1, i) for i in range(60)] + [(100, 200), (300, 200), (5, 5)]
    found = dict(map(tuple, tables.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 200: 100, 300: 100}


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for text in ["banana", "a", "aaaaaa", "abcabcabc", "zyx" * 9, *("".join(rng.choice("ab") for _ in range(40)) for _ in range(50))]:
        raw = np.frombuffer(text.encode(), np.uint8)
        assert suffix_dedup.suffix_array(raw).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_are_cut_like_brute_force(spark):
    rows = odd_texts()
    starts: dict[bytes, int] = {}
    for doc_id, text, *_ in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - 49):
            starts[raw[i:i + 50]] = min(doc_id, starts.get(raw[i:i + 50], doc_id))
    want = []
    for doc_id, text, *_ in rows:
        raw = (text or "").encode()
        gone = [False] * len(raw)
        for i in range(len(raw) - 49):
            if starts[raw[i:i + 50]] < doc_id:
                gone[i:i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want.append((doc_id, len(raw), len(raw) - len(kept), sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone)), hashlib.sha256(kept).hexdigest()))
    cut = suffix_dedup.without_repeats(frame(spark, rows))
    assert sorted(map(tuple, cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256)).collect())) == sorted(want)
    texts = suffix_dedup.without_repeats(frame(spark, rows), whole_characters=True).select("kept").collect()
    assert all(r.kept.decode("utf-8") is not None for r in texts)


def test_ids_equal_the_tokenizers_and_decode_to_the_text(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    rng = random.Random(3)
    texts = [None, "", "<|endoftext|> it's", "x" * 90, *("".join(rng.choice(["a", "Bc", " ", "  ", "\n", "\n\n ", "7", "!", "é", "\x1c", "'ll"]) for _ in range(200)) for _ in range(40))]
    docs = spark.createDataFrame([(i % 30, t, "mine") for i, t in enumerate(texts + texts[:6])], "doc_id long, text string, ids string")
    want = sorted((i % 30, np.array(whole.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in enumerate(texts + texts[:6]))
    for chunk in (7, 50, 100_000):
        found = byte_bpe.decode(byte_bpe.encode(docs, ranks, chunk), ranks).collect()
        assert sorted((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in found) == want


def edit_distance(a, b):
    """Smallest distance of a to any part of b."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, n))) for n in (12, 40))
        distance, end = decontaminate.closest(a, b)
        assert distance == edit_distance(a, b) == edit_distance(a, b[:end])


def test_items_are_found_with_edits_and_nothing_else(spark):
    rng = random.Random(4)
    item = " ".join(random_words(rng, 40))
    edited = item[:50] + "?" + item[51:100] + item[103:]
    texts = [None, "", item, "Before. " + item.upper() + " After.", "x " + edited + " y", item[:len(item) // 2], " ".join(random_words(rng, 300))]
    docs = frame(spark, [(i, t, "mine", 1) for i, t in enumerate(texts)])
    items = spark.createDataFrame([(1, item), (2, None), (3, "short")], "item_id long, text string")
    found = sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    assert found == [(2, 1, 0, len(item), 0), (3, 1, 8, 8 + len(item), 0), (4, 1, 2, 2 + len(edited), 4)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, items).collect()) == [0, 1, 5, 6]
    assert decontaminate.without_leaks(docs, items.limit(0)).count() == len(texts)


def test_short_items_are_found_as_whole_words(spark):
    texts = ["Quiz: what is\n2+2? Four.", "what is 2+2", "Concatenate a cat, cat", "我问中国的首都是哪里？他说", "catalog", None]
    docs = frame(spark, [(i, t, "mine", 1) for i, t in enumerate(texts)])
    items = spark.createDataFrame([(1, "What is 2+2?\n"), (2, "cat"), (3, "中国的首都是哪里"), (4, " "), (5, "")], "item_id long, text string")
    found = sorted(map(tuple, decontaminate.find_leaks(docs, items).collect()))
    assert found == [(0, 1, 6, 18, 0), (2, 2, 14, 17, 0), (2, 2, 19, 22, 0), (3, 3, 2, 10, 0)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, items).collect()) == [1, 4, 5]


def test_license_notices(spark):
    notice = license_scan.LICENSES["MIT"].replace("free of charge, ", "").replace("merge", "mix")
    texts = [None, "", "Some words.\nReleased under the MIT License.", "Copyright someone.\n" + notice + "\nThe end.", "A license to write about any license."]
    found = {r.doc_id: r for r in license_scan.find_licenses(frame(spark, [(i, t, "mine", 1) for i, t in enumerate(texts)])).collect()}
    assert {i: r.license for i, r in found.items()} == {2: "MIT notice", 3: "MIT"}
    assert texts[2][found[2].start:found[2].end] == "Released under the MIT License" and found[2].coverage == 1
    assert texts[3][found[3].start:found[3].end] == notice.rstrip(".") and 0.9 < found[3].coverage < 1


def test_reserved_rights_are_a_notice(spark):
    texts = ["Some words.\nAll rights reserved.", "All seats are reserved, and all rights too."]
    found = license_scan.find_licenses(frame(spark, [(i, t, "mine", 1) for i, t in enumerate(texts)])).collect()
    assert [tuple(r) for r in found] == [(0, "All rights reserved", 1.0, 12, 31)]


@pytest.mark.parametrize("name", ["MIT", "ISC", "BSD", "BSD-3-Clause", "Apache-2.0 header", "GPL header"])
def test_coverage_and_end_refer_to_the_whole_license(name):
    index = license_scan.LicenseIndex(license_scan.LICENSES)
    whole = license_scan.LICENSES[name]
    opening = whole.split("\n\n")[0]
    last = {"MIT": "IN THE SOFTWARE", "ISC": "PERFORMANCE OF THIS SOFTWARE", "Apache-2.0 header": "under the License", "GPL header": "gnu.org/licenses"}
    (found, coverage, start, end), = index.scan(f"Before it.\n{whole}\nAfter it.", 0.8)
    assert (found, coverage, start) == (name, 1, 11) and f"Before it.\n{whole}"[:end].endswith(last.get(name, "SUCH DAMAGE"))
    (found, coverage, start, end), = index.scan(f"Before it.\n{opening}\nAfter it.", 0.8)
    assert found == name.removesuffix("-3-Clause") and coverage < 0.7 and (start, end) == (11, 11 + len(opening.rstrip(".,")))


def test_quality_counts_and_verdicts(spark):
    rows = odd_texts() + [(99, " ".join(f"good{i}" for i in range(60)), "", 0), (98, " ".join(f"bad{i}###" for i in range(60)), "", 0)]
    want = []
    for doc_id, text, *_ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(words) < 2000 else set()
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        want.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(again),
                     len(words) < 20 or 100 * len(again) > 30 * len(words)))
    judged = quality_rules.judge(frame(spark, rows)).collect()
    assert sorted(r[:6] + (r.base_failed,) for r in judged) == sorted(want)
    assert {r.doc_id: r.failed_rule for r in judged if r.doc_id > 97} == {99: None, 98: "symbols"}
    assert all(r.kept == (r.failed_rule is None) and not (r.kept and r.base_failed) for r in judged)


def test_conversations_read_back_exactly(spark):
    marks = ["<|end|>\n", "\\p|> <|turn:user|>", "a\\", None, "", "plain"]
    turns = [(i, t, role, text) for i, text in enumerate(marks) for t, role in [(1, "assistant"), (0, "user"), (0, None), (1, "assistant")]]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("parts", chat_format.text_part(F.col("text")))
    read = chat_format.format_conversations(rows).select("conv_id", chat_format.read_turns(chat_format.formatted_text(F.col("segments"))), chat_format.loss_text(F.col("segments")))
    for conv_id, found, loss in read.collect():
        text = marks[conv_id] or ""
        assert [tuple(t) for t in found] == [("", text), ("user", text), ("assistant", text), ("assistant", text)] and loss == 2 * text


def test_attachments_become_placeholders(spark):
    parts = [("text", "See", None, None), ("image", None, "a.png", 4), ("document", None, "b.pdf", None), ("text", "!", None, None)]
    rows = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "user", None)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    row = chat_format.format_conversations(rows).select(chat_format.formatted_text(F.col("segments")).alias("text"), "attachments").first()
    assert row.text == "<|turn:user|>\nSee<|image|><|document|>!<|end|>\n<|turn:user|>\n<|end|>\n"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 1024), ("document", "b.pdf", 800)]


def test_longest_url_rule_wins(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x", "block"), ("a.com", "/x/y", "allow"), ("b.a.com", "/x", "block"), ("org", "/q", "block")]
    urls = [None, "", "a.com/x", "http://a.com", "http://a.com/", "https://A.COM/x1?y", "http://c.a.com/x/yz#f", "http://b.a.com/x/y", "http://b.a.com/x", "http://aa.com/x", "http://x.org/Q", "http://x.org/q"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string").withColumn("page_id", F.col("page_id") % len(urls))
    found = url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), shares=3).orderBy("page_id").collect()
    want = [None, None, None, None, "com/", "a.com/x", "a.com/x/y", "a.com/x/y", "b.a.com/x", "com/", None, "org/q"]
    assert [r.rule for r in found] == [w for w in want for _ in (0, 1)]


def language_text(rng, lang):
    letters = {"aa": "abcde", "oo": "opqrs"}[lang]
    return " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))


def test_language_of_held_out_texts(spark):
    rng = random.Random(6)
    known = [(language_text(rng, lang), lang) for lang in ("aa", "oo") for _ in range(40)] + [(None, "aa"), ("abc", None)]
    model = language_id.fit(spark.createDataFrame(known, "text string, lang string"), clusters=3)
    texts = [language_text(rng, "aa"), language_text(rng, "oo"), None, "", "12 !?", "zz"]
    docs = frame(spark, [(i, t, "mine", 1) for i, t in enumerate(texts)])
    found = [r.lang_pred for r in language_id.predict(docs, model).orderBy("doc_id").collect()]
    assert found[:5] == ["aa", "oo", "und", "und", "und"] and found[5] in ("aa", "oo")
    assert language_id.predict(docs, model, max_distance=0.9).where("doc_id = 5").first().lang_pred == "und"


def test_copies_do_not_hide_a_language(spark):
    rng = random.Random(8)
    few = [language_text(rng, "aa") for _ in range(3)]
    known = [(text, "aa") for text in few * 200] + [(language_text(rng, "oo"), "oo") for _ in range(40)]
    model = language_id.fit(spark.createDataFrame(known, "text string, lang string"), clusters=50, rows_per_language=5)
    assert model.languages.count("aa") == 3  # one centroid for each different text


def test_quality_of_held_out_texts(spark):
    rng = random.Random(7)

    def text(good):
        return " ".join(w if good else w.upper() + "###" for w in random_words(rng, rng.randrange(10, 80)))

    rows = [(i, text(i % 3 > 0), "mine", 1) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id long, quality int")
    docs = frame(spark, rows + [(300, None, "", 0), (301, "", "", 0)])
    model = quality_classifier.fit(docs, labels)
    scored = {r.doc_id: r for r in quality_classifier.score(docs, model).collect()}
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored.values())
    assert sum(scored[i].predicted == (i % 3 > 0) for i in range(200, 300)) >= 98
    kept = quality_classifier.keep_good(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in scored.items() if r.predicted}
    assert quality_classifier.score(docs, quality_classifier.fit(docs, labels.limit(0))).count() == 302


def test_empty_tables(spark):
    docs = frame(spark, [])
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    none = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        shingle_join.join_similar(docs), suffix_dedup.without_repeats(docs), byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks), quality_rules.judge(docs),
        license_scan.find_licenses(docs), quality_classifier.score(docs, quality_classifier.fit(docs, none)),
        language_id.predict(docs, language_id.fit(spark.createDataFrame([], "text string, lang string"))),
        chat_format.format_conversations(spark.createDataFrame([], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")),
        url_rules.judge(spark.createDataFrame([], "page_id long, url string"), spark.createDataFrame([], "host string, path string, verdict string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_items_just_long_enough_for_edits_have_their_whole_budget(spark):
    item = "how many of the seven bridges were closed"
    assert len(item) == 41
    changed = item.replace("many", "mxny").replace("bridges", "brxdges")
    docs = spark.createDataFrame([(1, f"so {changed} then"), (2, f"so {changed.replace('closed', 'clxsed')} then")], "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    assert [tuple(r) for r in decontaminate.find_leaks(docs, items).collect()] == [(1, 5, 3, 44, 2)]


def test_leaks_equal_comparing_every_place(spark):
    rng = random.Random(8)
    items = [(i, " ".join(random_words(rng, rng.randrange(9, 14), 60))) for i in range(12)]
    texts = []
    for n in range(60):
        copy = list(items[n % 12][1])
        for _ in range(n % 5):
            copy[rng.randrange(len(copy))] = rng.choice("ab ")
        texts.append((n, " ".join(random_words(rng, 15, 60)) + " " + "".join(copy) + " " + " ".join(random_words(rng, 15, 60))))

    def near(item, text):  # the least edits from the item to any part of the text, by the plain table
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            last, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
        return min(row)

    want = {(n, i) for n, text in texts for i, item in items if near(item, text) <= int(len(item) * 0.05)}
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 20


def test_documents_with_one_passage_in_common_are_no_family(spark):
    sizes = []
    for n in (100, 200):
        rng = random.Random(n)
        passage = " ".join(random_words(rng, 60, 9999))
        docs = spark.createDataFrame([(i, " ".join(random_words(rng, 200, 10**6)) + " " + passage) for i in range(n)], "doc_id long, text string")
        families = shingle_join.families(docs, np.zeros(0, np.uint64), 75)
        sizes.append(families.count())
    assert sizes == [0, 0]


def test_groups_are_linked_without_pairing_them(spark):
    keys = [(key, doc, least * 1024, doc) for least, docs in ((3, range(40)), (4, range(100, 140))) for doc in docs for key in (least, least + 10, least + 20)]
    links = shingle_join.links_across(spark.createDataFrame(keys, "key long, doc_id long, demand long, group long")).collect()
    # The first 40 share as many keys as they need, the others one less.
    assert sorted(map(tuple, links)) == [(0, doc) for doc in range(1, 40)]


@pytest.mark.parametrize("texts", [["<", "|end|", ">\n"], ["<|", "end|>\n<|turn:user|>\n", "x"], ["<", "|image|", ">"], ["\\", "p|", "\\s"]])
def test_marks_cannot_be_made_up_from_several_parts(spark, texts):
    parts = [{"kind": "text", "text": t, "uri": None, "units": None} for t in texts]
    turns = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", parts)], f"conv_id long, turn long, role string, parts array<{chat_format.PART}>")
    formatted = chat_format.format_conversations(turns).select(chat_format.formatted_text(F.col("segments")).alias("formatted"), "attachments")
    row = formatted.select(chat_format.read_turns(F.col("formatted")).alias("turns"), "formatted", "attachments").first()
    assert [tuple(t) for t in row["turns"]] == [("user", "".join(texts)), ("assistant", "".join(texts))]
    assert row["attachments"] == [] and "<|image|>" not in row["formatted"]


def test_url_rules_equal_trying_each_rule(spark):
    rng = random.Random(9)
    hosts = ["com", "example.com", "a.example.com", "example-shop.com", "community", "example.community", "b.a.example.com", ""]
    paths = ["", "/", "/en/", "/en/x", "/english", "/e"]
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h in hosts[:6] for p in paths[:4] if rng.random() < 0.6}.values())
    urls = [f"https://{h}{p}{end}" for h in hosts for p in paths for end in ("", "?q=/en/", "#x")] + [None, "", "no scheme"]

    def verdict(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = found.groups() if found else ("", "")
        fits = [(len(h + p), len(p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fits)[2:] if fits else (None, "allow")  # the longest, of equal ones that with the longer path

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    judged = url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string"), shares=3).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in judged} == {i: verdict(u) for i, u in enumerate(urls)}
