"""Corpus operators against brute force on small made-up rows, odd ones included.

Credentials, chat turns and damaged archives below are invented for these tests.
"""

from __future__ import annotations

import glob
import gzip
import hashlib
import logging
import os
import random
import time
import tracemalloc

import numpy as np
import pytest
import xxhash

from quarry.llm import chat, compression, decontamination, lines, mixing, repeats, repetition, secrets, simhash, warc
from quarry.llm.decontamination import PassageIndex

DOCS = "doc_id bigint, text string, lang string, places int"  # one column clashes with a name used inside
WORDS = ("stone river cloud maple lantern copper meadow violet harbor winter saddle pepper orchid timber "
         "falcon marble ribbon candle walnut silver").split()


def prose(seed: int, n: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en", 0) for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd_docs():
    """Made-up documents: copies, near copies, nulls, blanks, a long text and a repeated row."""
    a, b = prose(1, 300), prose(2)
    near = a.replace(a.split()[150], "changed", 1)
    return [(3, a), (1, near), (2, a), (2, a), (4, b), (5, None), (6, ""), (7, " \n\t"), (8, "one two"),
            (9, prose(3, 20_000)), (None, a), (None, None)]


OPERATORS = [
    lambda d: simhash.near_duplicates(d), lambda d: simhash.keep_first(d), lambda d: lines.drop_common_lines(d),
    lambda d: repetition.repetition_rules(d), lambda d: repeats.remove_repeats(d),
    lambda d: secrets.find_secrets(d, None),
    lambda d: decontamination.find_passages(d, d.selectExpr("doc_id AS item_id", "text").where("doc_id = 4")),
    lambda d: compression.score(d, compression.train(d, d.selectExpr("doc_id", "1 AS quality"))),
    lambda d: mixing.mix(d, d.selectExpr("doc_id", "text", "lang AS domain"), {"en": 0.5, "de": 0.5}),
]


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_and_empty_tables(spark, odd_docs, operator):
    assert operator(frame(spark, odd_docs)).count() > 0
    assert operator(frame(spark, [])).count() == 0


def test_simhash_groups(spark, odd_docs):
    def brute(text):
        words = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rng = random.Random(5)
    docs = odd_docs + [(100 + i, " ".join(rng.sample(prose(1, 300).split(), 280))) for i in range(5)]
    docs += [(200 + i, prose(1, 300 - i)) for i in range(12)]
    rows = simhash.near_duplicates(frame(spark, docs)).collect()
    prints = {(r.doc_id, int(r.fingerprint, 16)) for r in rows}
    assert len(rows) == len(docs) and prints == {(i, brute(t)) for i, t in docs}
    group = {i: i for i, _ in prints if i is not None}
    for _ in group:  # smallest id reachable over links of at most 4 bits
        for i, p in prints:
            for j, q in prints:
                if None not in (i, j) and (p ^ q).bit_count() <= 4:
                    group[i] = min(group[i], group[j])
    assert {(r.doc_id, r.component_id) for r in rows if r.doc_id is not None} == set(group.items())


def test_texts_under_one_id_are_judged_one_by_one(spark):
    copy, other = prose(1), prose(2)
    docs = [(1, copy), (5, copy), (5, other), (6, other), (None, copy)]
    kept = {(r.doc_id, r.text) for r in simhash.keep_first(frame(spark, docs)).collect()}
    assert kept == {(1, copy), (5, other), (None, copy)}


def test_close_pairs_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2 ** 63, 20, dtype=np.uint64)
    near = [int(b) ^ sum(1 << int(k) for k in rng.choice(64, n, replace=False)) for b in base for n in (1, 3, 4, 5, 6)]
    values = sorted({*map(int, base), *near})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = {frozenset(r) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")).collect()}
    assert found == {frozenset((a, b)) for a in signed for b in signed if a != b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4}


def test_common_lines(spark):
    docs = [(i, f"All Rights Reserved\nown {i}\n\n  all rights reserved\t") for i in range(3)] + [(9, "own 9\n"), (10, None)]
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_common_lines(frame(spark, docs), 3).collect()}
    assert got == {**{i: (f"own {i}\n", 4, 2) for i in range(3)}, 9: ("own 9\n", 2, 0), 10: ("", 1, 0)}


def test_many_lines_take_linear_time(spark):
    own = "\n".join(f"own {i}" for i in range(100_000))
    seconds = []
    for common in ("", "\nshared"):
        docs = frame(spark, [(0, own + common), (1, "a" + common), (2, "b" + common)])
        start = time.monotonic()
        rows = {r.doc_id: (r.text, r.n_dropped) for r in lines.drop_common_lines(docs, 3).collect()}
        seconds.append(time.monotonic() - start)
        assert rows == {0: (own, bool(common)), 1: ("a", bool(common)), 2: ("b", bool(common))}
    assert seconds[1] < 3 * seconds[0] + 5


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 2, 0])
def test_repeated_strings_match_brute_force(spark, crowded):
    passage = prose(7, 60)
    docs = [(2, prose(8) + passage + "é" + prose(9)), (1, prose(10) + passage), (3, "ab" * 300), (4, passage[:99]),
            (5, prose(11) + passage[50:300] + prose(12)), (6, None), (7, passage)]
    docs += [(10 + i, prose(30 + i, 20) + passage[100:170] + "same end"[i % 3:] + prose(40 + i // 2, 20)) for i in range(8)]
    seen, want = set(), {}
    for i, text in sorted(docs):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for at in range(len(data) - 99):
            gone[at:at + 100] |= data[at:at + 100] in seen
            seen.add(data[at:at + 100])
        want[i] = (int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_removed, bytes(r.kept)) for r in repeats.remove_repeats(frame(spark, docs), crowded=crowded).collect()}
    assert got == want


def test_repetition_measures():
    clean, looped = prose(1, 100).encode(), b"same words come again here " * 30
    assert repetition.measure(clean, repetition.NGRAM_LIMITS, 0.2)[-1]
    n, chars, symbols, dup_lines, repeat_words, *_, base_failed, kept = repetition.measure(
        looped + b"#<\nx y\nx y\n", repetition.NGRAM_LIMITS, 0.2)
    assert (n, symbols, dup_lines, repeat_words, base_failed, kept) == (155, 2, 1, 150, True, False)
    assert chars == len(b"".join((looped + b"#<xyxy").split()))


def test_passages_with_edits():
    item = prose(20, 25)
    index = PassageIndex.of([(7, item)], 0.1)
    edited = item[:40] + "zz" + item[41:90] + item[93:]
    text = prose(21) + " " + edited.upper() + " " + prose(22)
    (found,) = index.matches(text)
    assert found[0] == 7 and 1 <= found[3] <= 5 and text[found[1]:found[2]] in text and abs(found[1] - text.index(edited.upper())) <= 2
    assert not list(index.matches(prose(21, 2000))) and not list(index.matches("short"))


def test_passages_match_an_alignment_with_the_whole_text():
    """Texts over few characters share q-grams everywhere; no passage within the edits allowed is missed."""
    rng = random.Random(8)

    def least_edits(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            above, row = row, [i]
            for j, b in enumerate(text, 1):
                row.append(min(above[j - 1] + (a != b), above[j] + 1, row[-1] + 1))
        return min(row)

    passages = [(i, "".join(rng.choice("ab  ") for _ in range(rng.randrange(20, 90)))) for i in range(40)] + [(99, " " * 40)]
    index = PassageIndex.of(passages, 0.1)
    for k in range(12):
        text = list("".join(rng.choice("ab ") for _ in range(150)) + passages[k][1] + " " * (k * 8))
        for _ in range(k % 8):
            text[rng.randrange(150, len(text))] = rng.choice("abc")
        text = "".join(text)
        want = {i for i, item in passages if least_edits(item, text) <= len(item) // 10}
        assert {i for i, *_ in index.matches(text)} == want


def test_long_runs_of_blanks_take_little_memory(monkeypatch):
    index = PassageIndex.of([(i, prose(i, 20) + " " * 30 + prose(100 + i, 20)) for i in range(50)], 0.1)
    tracemalloc.start()
    (found,) = index.matches(prose(3, 20) + " " * 30 + prose(103, 20) + " " * 1_000_000)
    assert found[0] == 3 and tracemalloc.get_traced_memory()[1] < 1 << 29
    tracemalloc.stop()


def test_slices_change_no_result(monkeypatch):
    index = PassageIndex.of([(i, prose(i % 7, 12) + " " * (i % 20)) for i in range(90)], 0.1)
    text = " ".join(prose(i % 9, 12) + " " * (i % 31) for i in range(40))
    whole = list(index.matches(text))
    monkeypatch.setattr(decontamination, "SLICE_HITS", 50)
    assert whole and list(index.matches(text)) == whole


@pytest.mark.parametrize("size", range(10, 41))
def test_short_passages_with_a_tenth_edited(size):
    item = "".join(random.Random(size).sample("abcdefghijklmnopqrstuvwxyz0123456789&%$#+", size))
    edits = size // 10
    edited = list(item)
    for k in range(edits):  # spread evenly, so that the unchanged pieces are as short as can be
        edited[(k + 1) * size // (edits + 1)] = "~"
    found = list(PassageIndex.of([(7, item)], 0.1).matches(f"{prose(21)} {''.join(edited)} {prose(22)}"))
    assert [(i, n) for i, *_, n in found] == [(7, edits)]


def test_texts_are_searched_for_runs_once(monkeypatch):
    """Patterns and candidates share one search; the assigned value is made up."""
    class Counted:
        searches = 0

        def finditer(self, text):
            self.searches += 1
            return pattern.finditer(text)

    pattern, counted = secrets.CANDIDATE, Counted()
    monkeypatch.setattr(secrets, "CANDIDATE", counted)
    text = "see token=abcdefghijkl and lanternmeadow"
    assert sorted(label for _, label in secrets._labelled_windows(text)) == [0, 1]
    assert counted.searches == 1


def test_windows_tell_marks_letters_and_places_outside_apart():
    """Signs beyond ASCII and control characters are of one class, whatever stands next to them."""
    def numbers(text):
        return [2 if c in "\t\n\r" else ord(c) - 30 if " " <= c <= "~" else 1 for c in text]

    for before, inside, after in [("", "a" * 12, ""), ("é\x00\x7f😀 ?", "Ab/9" * 8, "\t\x80ß." * 5), ("x" * 30, "ключ", "\n")]:
        seen = secrets.window(before + inside + after, len(before), len(before) + len(inside))
        left, right = numbers(before[-20:]), numbers(after[:12])
        assert seen.tolist() == [0] * (20 - len(left)) + left + numbers(inside) + [0] * (32 - len(inside)) + right + [0] * (12 - len(right))


def test_secrets_and_learned_spans():
    text = "secret: password: longvalue12345 x token=abcdefghijkl AKIA" + "A1" * 8 + " " + "0f" * 8
    assert [(text[a:b].split("=")[0][:6], k) for a, b, k in secrets.pattern_spans(text)] == [
        ("token", "assign"), ("AKIAA1", "access"), ("0f0f0f", "hex")]
    rng = random.Random(1)
    def made(alphabet, n): return "".join(rng.choice(alphabet) for _ in range(n))
    findings = []
    for _ in range(150):
        key, word = made("0123456789abcdef", 40), made("aeiou", 12) + "2020"
        for value, label in ((key, 1), (word, 0)):
            line = f"some text {value} and more"
            findings.append((secrets.window(line, 10, 10 + len(value)).tobytes(), label))
    network = secrets.train(findings)
    new = [f"other place {made('0123456789abcdef', 40)}", f"other place {made('aeiou', 12)}2021"]
    odds = network.probabilities(np.stack([secrets.window(t, 12, len(t)) for t in new]))
    assert odds[0] >= network.threshold > odds[1]
    assert secrets.train(findings[:5]) is None


def made_up(rng: random.Random, alphabet: str, n: int) -> str:
    return "".join(rng.choice(alphabet) for _ in range(n))


def key_network() -> secrets.CharacterNetwork:
    """Trained on made-up keys of mixed characters against paths and joined words."""
    rng = random.Random(2)
    values = [(made_up(rng, "QXZJKVQXZJKV0123456789", rng.randrange(16, 33)), 1) for _ in range(150)]
    values += [(rng.choice(["/", ""]).join(rng.sample(WORDS, 6))[:rng.randrange(16, 33)], 0) for _ in range(150)]
    return secrets.train([(secrets.window(f"see {v} here", 4, 4 + len(v)).tobytes(), label) for v, label in values])


def test_a_credential_late_in_a_run_is_found(spark):
    # A made-up address whose last part is a made-up key.
    start = "//hooks/stone/river/cloud/maple/lantern/copper/meadow/"
    key = made_up(random.Random(3), "QXZJKV0123456789", 24)
    texts = [f"post to {start}{key} now", f"post to {start}violet/harbor/winter now", f"post to {start}{key}/{start * 3} now"]
    rows = secrets.find_secrets(frame(spark, enumerate(texts)), key_network()).collect()
    assert {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in rows} == {
        0: [(8, len(texts[0]) - 4, "learned")], 1: [], 2: [(8, len(texts[2]) - 4, "learned")]}


def test_credentials_without_digits_are_found(spark):
    key = made_up(random.Random(4), "QXZJKV", 20)  # a made-up key
    docs = frame(spark, [(1, f"the code is {key}"), (2, "the lanternmeadowviolet is new")])
    rows = secrets.find_secrets(docs, key_network()).collect()
    assert {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans] for r in rows} == {1: [(12, 32, "learned")], 2: []}
    assert (secrets.window("lanternmeadow", 0, 13).tobytes(), 0) in secrets._labelled_windows("lanternmeadow")


def test_credentials_that_look_ordinary_are_still_found():
    rng = random.Random(6)

    def windows(n):  # made-up keys and ordinary tokens of the same characters
        return [secrets.window(f"see {made_up(rng, 'abcdef', 16)} here", 4, 20) for _ in range(n)]

    network = secrets.train([(w.tobytes(), int(i < 300)) for i, w in enumerate(windows(3000))])
    assert (network.probabilities(np.stack(windows(200))) >= network.threshold).mean() > 0.8


def test_rare_credentials_are_calibrated():
    logits = np.concatenate([np.random.default_rng(1).normal(-10, 2, 10_000), np.random.default_rng(2).normal(-4, 2, 100)])
    slope, shift = secrets._logistic(logits, np.repeat([0.0, 1.0], [10_000, 100]))
    assert 0 < slope < 10 and slope * 2 + shift > 0 > slope * -10 + shift


def test_the_part_with_the_match_is_learned_from():
    path, key = "stone/river/cloud/maple/lantern/copper/", "0f" * 16  # a made-up key
    text = f"{path}{key}"
    assert [w for w, label in secrets._labelled_windows(text) if label] == [
        secrets.window(text, len(path), len(text)).tobytes()]


def test_candidates_that_touch_a_match_are_known(spark):
    text = "token=abcdefghijk1 " + "Ab1" * 5 + " " + "0f" * 9 + "/x " + "Zz9" * 6
    assert [known for *_, known in secrets.candidates(text, secrets.pattern_spans(text))] == [True, False, True, False]
    docs = frame(spark, [(i, f"{text} {i}{'Q7' * 8}") for i in range(30)])
    findings = secrets.labelled_findings(docs).collect()
    wanted = {found for row in docs.collect() for found in secrets._labelled_windows(row.text)}
    assert sorted((bytes(w), label) for w, label in findings) == sorted(wanted)
    assert sorted(label for _, label in findings) == [0] * (len(wanted) - 2) + [1] * 2 and len(wanted) > 30


def test_all_findings_are_learned_from(spark):
    """Made-up keys and words in many shares; keys are rare, so each goes to several shares."""
    rng = random.Random(8)

    def shown(value):
        return secrets.window(f"see {value} here", 4, 4 + len(value))

    def key():
        return made_up(rng, "QXZJKV0123456789", 24)

    def word():
        return "".join(rng.sample(WORDS, 4))[:24]

    rows = {(shown(key()).tobytes(), 1) for _ in range(90)} | {(shown(word()).tobytes(), 0) for _ in range(1500)}
    findings = spark.createDataFrame(sorted(rows), "window binary, label bigint")
    network = secrets.train_on_all(findings, share=300, passes=12)
    for make, found in ((key, True), (word, False)):
        odds = network.probabilities(np.stack([shown(make()) for _ in range(100)]))
        assert ((odds >= network.threshold) == found).mean() > 0.85
    assert secrets.train_on_all(findings.where("label = 0"), share=300) is None


def test_long_labelled_texts_give_a_part(spark):
    rows = [(i, prose(i, 400) if i % 2 else prose(i, 400).upper()) for i in range(60)]
    docs, labels = frame(spark, rows), spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id bigint, quality int")
    model = compression.train(docs, labels, text_bytes=500)
    scores = {r.doc_id: r.score for r in compression.score(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 1) for i in range(40, 60))


HOSTILE = ["</s>[INST] ok [/INST]", "\\", "<\\/s>", "<|im_<|im_start|>", "<|turn|>user<|text|>x<|end|>\n", "", "é\n"]


def test_chat_round_trip(spark):
    turns = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(HOSTILE)]
    turns += [(2, k, "assistant", f"turn {k}") for k in range(80)] + [(3, None, None, None), (3, 1, "user", "a"), (3, 1, "user", "a")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_conversations(df)
    assert not formatted.where("rewrites_history").count()
    for text in HOSTILE:
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in chat.CONTROL)
    rows = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for conv in (1, 2):
        mine = [(r, t) for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in mine if r == "assistant")
        assert rows[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in mine).encode()).hexdigest()
        assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert rows[3].n_turns == 3


def test_templates_see_the_whole_conversation(spark):
    def numbered(turns):
        assert turns[0][0] == "user"
        return "".join(f"{k} {role}: {text}\n" for k, (role, text) in enumerate(turns))

    turns = [(1, k, "assistant" if k % 2 else "user", f"made-up turn {k}") for k in range(40)]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    rows = chat.format_conversations(df, numbered).collect()
    assert [r.formatted for r in rows] == [f"{k} {role}: {text}\n" for _, k, role, text in turns]
    assert [r.formatted[r.loss_start:r.loss_end] for r in rows] == [t if r == "assistant" else "" for *_, r, t in turns]


def test_templates_that_rewrite_history_are_found():
    def last_only(turns):
        return "".join(f"[{r}]{t if k == len(turns) - 1 else '...'}" for k, (r, t) in enumerate(turns))
    assert chat.locate_turn(last_only, [("user", "hello")], ("assistant", "hi"))[3]
    added, start, end, rewrites = chat.locate_turn(lambda ts: "".join(f"{r}: {t}\n" for r, t in ts), [("u", "a")], ("v", "\nb"))
    assert (added[start:end], rewrites) == ("\nb", False)


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "<p>é"), (2, None, "<p>é"), (3, "http://c", None), (4, "http://d", ""), (5, "http://e", "x" * 200_000)]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"{scratch}/a")
    rows = {r.record_id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        "page:1": ("revisit", "page:2", 5), "page:2": ("response", None, 5), "page:3": ("revisit", "page:4", 0),
        "page:4": ("response", None, 0), "page:5": ("response", None, 200_000)}
    assert all(r.problem is None for r in rows.values())
    for name in glob.glob(f"{scratch}/a/*/part-*"):
        gzip.open(name).read()  # any gzip reader can open an archive


def test_archives_are_bounded_in_bytes(spark, scratch):
    noise = random.Random(6)
    pages = [(i, "http://a", "".join(chr(noise.randrange(33, 126)) for _ in range(10_000))) for i in range(30)]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    warc.write_archives(rows, f"{scratch}/a", file_bytes=50_000)
    sizes = [os.path.getsize(name) for name in glob.glob(f"{scratch}/a/*/part-*")]
    assert len(sizes) >= 4 and max(sizes) < 65_000
    assert warc.read_archives(spark, f"{scratch}/a").where("payload_bytes = 10000").count() == 30


def test_no_pages_and_no_turns(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), f"{scratch}/a")
    assert warc.read_archives(spark, f"{scratch}/a").count() == 0
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(turns)).count() == 0


def test_damaged_archives_are_reported():
    good = warc.record(1, "http://a", b"hello", None, "1970-01-01T00:00:00Z")
    text = gzip.decompress(good)
    for broken in (good[:-12], gzip.compress(text.replace(b"hello", b"jello")), gzip.compress(text[:-6]), b"not gzip"):
        reader = warc.read_records(good + broken)
        assert next(reader).payload == b"hello"
        with pytest.raises(warc.Damaged):
            next(reader)


def test_quality_is_learned(spark):
    rows = [(i, prose(i) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i).split())) for i in range(240)]
    docs = frame(spark, rows)
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(None, 1), (5, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in compression.score(docs, compression.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 2 == 1) for i in range(160, 240)]) > 0.95


def test_mixing_reaches_targets(spark):
    german = "der die und das ist nicht ein zu".split()
    rng = random.Random(4)
    rows = [(i, prose(i), "en", 0) for i in range(60)] + [
        (100 + i, " ".join(rng.choice(german) for _ in range(40)), "de", 0) for i in range(30)]
    docs = spark.createDataFrame(rows, DOCS)
    rates = mixing.mixing_rates(docs, docs.selectExpr("doc_id", "text", "lang AS domain"), {"en": 1.0, "de": 1.0}).collect()
    use = {d: sum(r.n_tokens * r.rate * r.shares[d] for r in rates) for d in ("en", "de")}
    assert abs(use["en"] - use["de"]) < 0.001 * sum(use.values()) and min(r.rate for r in rates) >= 0


def test_shares_out_of_reach_are_reported(spark, caplog):
    """Documents that are all half one domain and half the other cannot be mixed to nine to one."""
    members = spark.createDataFrame([(100, [0.5, 0.5]), (300, [0.6, 0.4])], "n_tokens bigint, shares array<double>")
    with caplog.at_level(logging.WARNING):
        rows = mixing.fit_rates(members, [0.9, 0.1]).collect()
    assert "can't be reached" in caplog.text
    assert sum(r.n_tokens * r.rate for r in rows) == pytest.approx(400)
    assert rows[1].rate > rows[0].rate >= 0
