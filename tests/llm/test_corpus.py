"""Text-corpus operators against brute force, on small made-up texts with nulls, repeats and clashing columns."""

from __future__ import annotations

import json
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tablelearn.llm import language, leaks, packing, pages, simhash, spots, suffixes, tokens, urls
from tablelearn.llm.components import connected_components
from tablelearn.llm.queries import document_languages, packing_input, with_next_text


def prose(seed: int, words: int) -> str:
    """Invented text of random syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("ba do ki lu me ne po ra si tu".split(), k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Copies, near copies, a shared passage, null and empty texts, a null id, a repeated row, clashing column names."""
    base, shared = prose(1, 300), prose(99, 80)
    rows = [(1, base), (2, base), (3, base.replace(base.split()[150], "xx", 1)), (4, prose(2, 120) + " " + shared + " " + prose(3, 90)),
            (5, prose(4, 60) + "\n" + shared), (6, None), (7, ""), (8, "é" * 900), (None, prose(5, 20)), (9, prose(6, 100)), (9, prose(6, 100))]
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, row string, component_id int")


@pytest.mark.parametrize("length", [400, 151])
def test_repeated_strings_match_brute_force(odd_texts, length):
    texts = [(r.doc_id, (r.text or "").encode()) for r in odd_texts.collect()]
    seen = Counter(t[i:i + length] for _, t in texts for i in range(len(t) - length + 1))
    expected = []
    for key, text in texts:
        gone = {i + k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for k in range(length)}
        spans = sum(i in gone and i - 1 not in gone for i in range(len(text)))
        expected.append((str(key), len(text), spans, bytes(c for i, c in enumerate(text) if i not in gone)))
    found = [(str(r.row.doc_id), r.n_bytes, r.n_spans, bytes(r.kept)) for r in suffixes.remove_repeats(odd_texts, length=length).collect()]
    assert sorted(found) == sorted(expected)


def test_cuts_keep_whole_characters_and_short_runs():
    text = "aé bc dé".encode()
    assert suffixes.without(text, [2], [5]) == (10, 1, text[:2] + text[5:])
    assert suffixes.without(text, [2], [5], whole_characters=True) == (10, 1, b"a" + text[5:])
    assert suffixes.without(text, [2, 4], [5, 8], least_words=4) == (10, 0, text)


def test_near_duplicate_groups_match_all_pairs(odd_texts):
    marks = {r.doc_id: simhash.fingerprint((r.text or "").encode()) for r in odd_texts.collect() if r.doc_id}
    group = {i: i for i in marks}
    for _ in marks:
        for a, b in combinations(marks, 2):
            if ((marks[a] ^ marks[b]) & (1 << 64) - 1).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    found = {r.id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(odd_texts).collect() if r.id}
    assert found == {i: (marks[i], group[i]) for i in marks}
    assert {r.doc_id for r in simhash.keep_first(odd_texts).collect()} == {None, *group.values()}


def test_anchors_meet_within_two_bits():
    rng = np.random.default_rng(3)
    one = rng.integers(-2 ** 63, 2 ** 63 - 1, 300)
    other = one ^ (np.int64(1) << rng.integers(0, 63, 300)) ^ (np.int64(1) << rng.integers(0, 63, 300))
    assert all(h in n for h, n in zip(simhash.home_anchors(one), simhash.near_anchors(other)))


def test_copies_at_anchors_are_never_broadcast(spark, capsys):
    pairs = simhash.links(spark.createDataFrame([(0, 1), (3, 2), (-1, 3), (7, 4)], "fingerprint long, first_id long"))
    assert {frozenset(r) for r in pairs.collect()} == {frozenset(p) for p in [(1, 2), (2, 4)]}
    pairs.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 45), (7, 7), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(2, 31), 1), 45: 40, 50: 40} | ({1: 1} if 1 in found else {})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_leaks_found_with_other_values(spark):
    asked = "A train to Boston leaves at 10 with 200 riders and each of them pays 5 dollars so how much is paid in total by the riders"
    items = spark.createDataFrame([(1, asked), (2, None), (3, "too short")], "item_id int, text string")
    changed = asked.replace("Boston", "Dallas").replace("10", "7").replace("200", "350")
    texts = spark.createDataFrame([(1, prose(7, 50) + " " + changed + " " + prose(8, 50)), (2, prose(9, 200)), (3, None), (4, "")],
                                  "doc_id long, text string")
    assert [(r.id, r.item_id) for r in leaks.find_leaks(texts, items).collect()] == [(1, 1)]
    assert sorted(r.doc_id for r in leaks.drop_leaking(texts, items).collect()) == [2, 3, 4]


def test_leaks_found_beside_a_variant(spark):
    asked = "A train to Boston leaves at 10 with 200 riders and each of them pays 5 dollars so how much is paid in total by the riders"
    variant = asked.replace("Boston", "New York").replace("10", "7").replace("200", "350").replace("5 dollars", "8 euros")
    mixed = asked.replace("them pays 5", "them pays 6")
    short = "Add 3 and 4 to 5 and 6"
    items = spark.createDataFrame([(1, asked), (2, short)], "item_id int, text string")
    texts = spark.createDataFrame([
        (1, f"{asked} {variant}"), (2, f"{variant} {prose(7, 40)} {asked} {variant} {mixed}"), (3, prose(9, 200)),
        (4, f"{short} {short.replace('3', '8').replace('5', '9')} {short.replace('4', '1').replace('6', '2')}")], "doc_id long, text string")
    assert {(r.id, r.item_id, r.slot_agreement) for r in leaks.find_leaks(texts, items).collect()} == {(1, 1, 1.0), (2, 1, 1.0), (4, 2, 1.0)}


def test_leaks_found_in_other_letter_case(spark):
    asked = "Ann walks to Boston. She needs 10 hours. Then Tom drives Ann home. How far is it if Tom drives at 50 mph for 3 hours?"
    items = spark.createDataFrame([(1, asked)], "item_id int, text string")
    texts = spark.createDataFrame([(1, asked.lower()), (2, prose(7, 40) + " " + asked.upper()), (3, asked), (4, asked.lower().replace("10", "12")),
                                   (5, prose(8, 90).title())], "doc_id long, text string")
    assert sorted(r.id for r in leaks.find_leaks(texts, items).collect()) == [1, 2, 3, 4]


def test_spot_links_match_all_pairs(spark):
    said = [" ".join(f"the {w}" if i % 3 else w for i, w in enumerate(prose(11, 200).split()))]
    said += [said[0], said[0].replace(said[0].split()[40], "zz", 1), "the of", "", prose(12, 50)]
    texts = spark.createDataFrame(list(enumerate(said)), "doc_id long, text string")
    members, links = spots.near_duplicates(texts)
    assert {r.id: r.class_id for r in members.collect()} == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5}
    sets = {r.doc_id: set(r.s) for r in spots.add_signatures(texts, "text", "s").collect()}
    alike = {(a, b) for a, b in combinations((0, 2, 3, 4, 5), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert {(r.a, r.b) for r in links.collect()} == alike == {(0, 2)}


def test_packing_holds_all_and_no_conflict(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice([0, None, 5, 40, 99, 100, 101, 350]), f"s{min(i % 9, 4)}", rng.randint(0, 60)) for i in range(400)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id long, length int, source string, cluster int"), 100).toPandas()
    assert packed.groupby("id").length.sum().to_dict() == {i: n or 0 for i, n, _, _ in rows}
    placed = packed[packed.length > 0]
    assert placed.bin_id.notna().all() and placed.groupby("bin_id").length.sum().max() <= 100
    for column in (2, 3):
        assert not placed.assign(v=[rows[i][column] for i in placed.id]).duplicated(["bin_id", "v"]).any()


def test_packing_counts_words_between_any_white_space(spark):
    said = ["Hello big world", "\nhello big world", "\t\r\n Hello  big\tworld \n", "hello big world\n", " \n\t", "", None]
    texts = spark.createDataFrame([(i, "s", t) for i, t in enumerate(said)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in packing_input(texts).collect()}
    assert [found[i].length for i in range(7)] == [3, 3, 3, 3, 0, 0, 0]
    assert len({found[i].cluster for i in range(4)}) == 1


def test_language_of_held_out_texts(spark):
    sounds = {"aa": "ba do ki", "bb": "lu me ne", "cc": "po ra si"}
    rng = random.Random(2)
    rows = [(i, "".join(rng.choices([*sounds[k].split(), " "], k=150)), k) for i, k in enumerate(list(sounds) * 40)]
    texts = spark.createDataFrame([*rows, (200, None, "aa"), (201, "12 34", None)], "doc_id long, text string, lang string")
    found = {r.row.doc_id: r.lang_pred for r in language.predict(texts, language.train(texts.where("doc_id < 60"))).collect()}
    assert sum(found[i] == k for i, _, k in rows[60:]) >= 58 and found[200] == found[201] == "und"


def test_language_without_labels(spark, tmp_path):
    rows = [(1, "some words", None), (2, "12", "aa"), (3, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted((r.doc_id, r.lang_pred, r.score) for r in document_languages(spark, str(tmp_path)).collect()) == [
        (1, "und", 0.0), (2, "und", 1.0), (3, "und", 1.0)]


@pytest.mark.parametrize("ids", [[-2 ** 63, -5, 0, 2 ** 63 - 2, 2 ** 63 - 1], [*range(3000), 2 ** 60], [7], []])
def test_next_texts_for_any_ids(spark, ids):
    texts = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string").repartition(4)
    after = dict(zip(sorted(ids, reverse=True), [*sorted(ids, reverse=True)[1:], *([max(ids)] if ids else [])]))
    assert {r.doc_id: r.next_text for r in with_next_text(texts).collect()} == {i: str(j) for i, j in after.items()}


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/x/", "block"), ("net", "/", "block")]
    expected = {"http://B.A.com/x/1?q": ("b.a.com", "/x/1", "a.com/x/", "block"), "https://a.com#f": ("a.com", "", None, "allow"),
                "http://xa.com/x/": ("xa.com", "/x/", "com/", "allow"), "s://q.net/": ("q.net", "/", "net/", "block"),
                "no url": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages_table = spark.createDataFrame([(u, "x") for u in expected], "url string, host string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(pages_table, rules).collect()} == expected


def test_main_text_and_marginals():
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>One  two.<br>"
            "Three.<p>Four <b>five</b>.</article><div class='comments'><p>Nice!</p></div><footer>&copy; x</footer></body>")
    trees = [pages.parse(page) for _ in range(20)]
    assert all(pages.label_by_markup(t) for t in trees)
    model = pages.fit(trees)
    assert pages.main_text(page, model) == "A & B\n\nOne two. Three.\n\nFour five." and pages.main_text("", model) == ""
    nodes = [pages.Node(-1, ("r",)), pages.Node(0, ("a",)), pages.Node(1, ("b",)), pages.Node(0, ("c",))]
    small = pages.TreeModel({"r": 0.3, "a": -1.0, "b": 2.0, "c": 0.5})
    total, true = 0.0, np.zeros(4)
    for code in range(16):
        state = [code >> i & 1 for i in range(4)]
        weight = np.exp(sum(s * small.weights[n.features[0]] for s, n in zip(state, nodes))
                        + sum(small.edges[state[n.parent]][s] for s, n in zip(state[1:], nodes[1:])))
        total, true = total + weight, true + weight * np.array(state)
    assert np.allclose(pages.marginals(nodes, small)[0], true / total)


def test_token_counts_match_the_library(spark):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    said = [prose(1, 50), "It's  two\n spaces ", " a", "x <|endoftext|> y", "", None, "naïve 日本語\ttab\n\nend", "a\u2003b c\x85 d"]
    found = tokens.count_tokens(spark.createDataFrame(list(enumerate(said)), "doc_id long, text string"), definition)
    library = tokens.Tokenizer.from_str(json.dumps(json.loads(definition)))
    expected = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(said)}
    assert {r.row.doc_id: r.n_tokens for r in found.collect()} == expected
