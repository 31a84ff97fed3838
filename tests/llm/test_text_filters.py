import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from pyspark.sql import functions as F

from deedflow.llm import boosted_trees, decontamination, language_id, licenses, personal_data, quality
from tests.llm.data import ODD, documents, words


def test_languages_on_held_out_documents(spark, data_root):
    rows = language_id.document_languages(spark, f"{data_root}/sf0.01").alias("p").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet"), "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_languages_of_odd_texts(spark):
    docs = documents(spark, [*ODD, " ".join(words(80, 1))])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(docs, language_id.language_profiles(docs)).collect()}
    assert [found[i] for i in range(4)] == [("und", 0.0)] * 4
    assert found[len(ODD)][0] == "en" and found[len(ODD)][1] > 0.5
    assert {r.lang_pred for r in language_id.identify(docs, language_id.language_profiles(docs.limit(0))).collect()} == {"und"}


def test_letters_of_all_planes_count(spark):
    adlam, capital_i = "\U0001E900\U0001E901\U0001E92A \U0001E902", "\u0130\u0130"
    docs = documents(spark, [adlam, capital_i, "\U0001F600 \u0661"])
    found = language_id.identify(docs, language_id.language_profiles(docs)).collect()
    assert [r.lang_pred for r in sorted(found)] == ["en", "en", "und"]
    assert (language_id.grams(adlam) == language_id.grams(adlam.lower())).all()


def test_personal_data_in_a_long_log(spark):
    """A made-up log with thousands of matches, more than are placed at a time."""
    log = "".join(f"10.0.{i % 300}.{i % 199} user{i}@host.example call +1 203 555 {1000 + i} order {123456789 + i}\n" for i in range(700))
    row = personal_data.find_personal_data(documents(spark, [log])).first()
    wanted = standard_spans(log)
    assert row.base_sha256 == hashlib.sha256(",".join(wanted).encode()).hexdigest()
    assert set(wanted) <= set(row.spans.split(",")) and row.n_email == 700


def test_labelers_add_accounts_documents_numbers_and_names(spark):
    """Made-up numbers and names; the account numbers are published examples."""
    texts = {
        "Pay to IBAN DE89 3704 0044 0532 0130 00 today": "account:12:39",
        "account DE89370400440532013000.": "account:8:30",
        "code DE88 3704 0044 0532 0130 00 x": "",  # wrong check digits
        "my passport C01234567 is lost": "document:12:21",
        "part AB123456 in stock": "",
        "call 203 555 1234 now": "number:5:17",
        "order 123 456 789 0 shipped": "",
        "my name is Mary Q. Smith, dear John O'Brien": "name:11:24,name:31:43",
        "mail a@b.example or +1 203 555 1000": "email:5:16,phone:20:35",
    }
    rows = sorted(personal_data.find_personal_data(documents(spark, list(texts))).collect())
    assert {text: row.spans for text, row in zip(texts, rows, strict=True)} == texts


def test_reliabilities_follow_from_votes_alone():
    """Votes are drawn from labelers of known reliability; the beliefs come close to the true probabilities."""
    share, right = 0.4, (0.9, 0.7, 0.8)  # of spans that are personal; of each labeler's votes, all of them 1 or -1

    def chance(votes, truth):
        return (share if truth else 1 - share) * np.prod([r if (v > 0) == truth else 1 - r for v, r in zip(votes, right)])

    patterns = [(a, b, c) for a in (-1, 1) for b in (-1, 1) for c in (-1, 1)]
    counts = {votes: round(1e6 * (chance(votes, True) + chance(votes, False))) for votes in patterns}
    belief = personal_data.reliabilities(counts, rounds=2000)
    for votes in patterns:
        assert abs(belief[votes] - chance(votes, True) / (chance(votes, True) + chance(votes, False))) < 0.02, votes


def test_overlaps_equal_a_plain_comparison(spark):
    rng = np.random.default_rng(3)
    rows = []
    for n in (0, 1, 2, 3, 7, 8, 40):
        edges = sorted(rng.choice(200, 2 * n, replace=False).tolist())
        rows += [(list(zip(edges[::2], edges[1::2])), (at, at + size)) for at in range(0, 200, 7) for size in (1, 9)]
    frame = spark.createDataFrame(rows, "placed array<struct<start:int,stop:int>>, span struct<start:int,stop:int>")
    found = frame.select("*", personal_data.overlaps(F.col("placed"), F.col("span")).alias("hit")).collect()
    for r in found:
        assert r.hit == any(p.start < r.span.stop and r.span.start < p.stop for p in r.placed)


def test_license_phrases_and_spans(spark):
    notice = licenses.TEMPLATES["mit"].upper().replace(" ", ", ")
    texts = [*ODD, "Released UNDER the MIT-License. under the mit license", "apache license version 2 apache license version 2",
             f"Intro. {notice} end", "permission is hereby granted to leave", "version 2 of the license", "CC BY-NC 4.0"]
    rows = sorted(licenses.scan_licenses(documents(spark, texts)).collect())[len(ODD):]
    assert [(r.n_phrases, r.first_word, r.last_word, r.phrase_labels, r.labels) for r in rows] == [
        (2, 1, 5, "mit", "mit"), (2, 0, 4, "apache-2", "apache-2"), (0, None, None, "", "mit"), (0, None, None, "", ""),
        (0, None, None, "", ""), (1, 0, 0, "cc-by-nc", "cc-by-nc")]
    assert rows[2].spans[0].start == 1 and rows[2].score == 1


def test_published_license_notices(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published by\n"
           "the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    notices = {
        gnu.format("program", ";", "General Public License", ";", "2"): "gpl-2",
        gnu.format("program", ":", "General Public License", ", ", "3"): "gpl-3",
        gnu.format("library", ";", "Lesser General Public License", ";", "2.1"): "lgpl-2.1",
        gnu.format("program", ":", "Lesser General Public License", ", ", "3"): "lgpl-3",
        gnu.format("program", ":", "Affero General Public License", ", ", "3"): "agpl-3",
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        commons.format("Attribution"): "cc-by",
        commons.format("Attribution-NonCommercial"): "cc-by-nc",
        commons.format("Attribution-NonCommercial-ShareAlike"): "cc-by-nc-sa",
    }
    rows = sorted(licenses.scan_licenses(documents(spark, [f"Some words. {n} More words." for n in notices])).collect())
    assert [r.labels for r in rows] == list(notices.values())


def test_a_match_counts_once_where_a_template_repeats_its_words():
    repeated = words(5, 1)
    template = " ".join([*repeated, "and", "again", *repeated])
    scanner = licenses.LicenseScanner({}, {"twice": template}, least_match=5, least_cover=0.1, gap=12)
    assert [s[3] for s in scanner.scan(" ".join(repeated).encode())[2]] == [5 / 12]
    assert [s[3] for s in scanner.scan(" ".join([*repeated, "or", *repeated]).encode())[2]] == [10 / 12]
    assert [s[3] for s in scanner.scan(template.encode())[2]] == [1]


def test_suffix_automaton_finds_the_longest_matches():
    sequences = [words(30, 1)[:12], words(30, 1)[5:20], words(15, 2)]
    automaton = licenses.SuffixAutomaton([[w.encode() for w in s] for s in sequences])
    text = words(30, 1)[3:18] + words(15, 2) + words(60, 3)
    for at, state, length in automaton.matches([w.encode() for w in text], 0, len(text)):
        runs = [n for n in range(at + 2) for s in sequences for i in range(len(s) - n + 1) if s[i:i + n] == text[at + 1 - n:at + 1]]
        assert length == max(runs), at


# Made-up addresses and numbers.
PERSONAL = ["mail a.b+c@x-y.example.org or a@b.c_d@e.fr now", "1.2.3.4.5.6.7.8 and 999.1.1.1, 01.02.03.04", "card 4111 1111-1111 1111 and 4111111111111112",
            "call +1 (974) 555-3436 or + 12", "é😀 +49 30 1234567 x@y", "12  34 " + "9" * 5000, "phone 030 123 4567"]
FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def standard_spans(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            n = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(n) <= 19 and luhn(n), "phone": 9 <= len(n) <= 15}[kind]:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def test_personal_data_equals_plain_regular_expressions(spark):
    texts = [*ODD, *PERSONAL]
    rows = sorted(personal_data.find_personal_data(documents(spark, texts)).collect())
    for text, row in zip(texts, rows, strict=True):
        base = standard_spans(text)
        kinds = Counter(s.split(":")[0] for s in base)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(kinds[k] for k in FORMS), text
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) or not base
    assert personal_data.find_personal_data(documents(spark, ["x"]).limit(0)).count() == 0


def repeated_by_hand(w):
    windows = {}
    for i in range(len(w) - 7):
        windows.setdefault(tuple(w[i:i + 8]), []).append(i)
    return len({j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)})


def test_quality_counts_and_verdicts(spark):
    block = " ".join(words(10, 4))
    texts = [*ODD, f"{block}\n{block}\nother #|words*\n" + " ".join(words(30, 6)), " ".join(words(200, 7)), "a " * 50]
    rows = sorted(quality.judge(documents(spark, texts), None).collect())
    for text, r in zip(texts, rows, strict=True):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated_by_hand(w))
        assert r.kept != r.base_failed == (len(w) < 20 or 100 * r.n_repeat_words > 30 * len(w))
    kept = quality.keep_good(documents(spark, texts), None).collect()
    assert sorted(r.doc_id for r in kept) == [r.doc_id for r in rows if r.kept] and kept[0].key == "x"


def test_trees_learn_and_respect_directions():
    rng = np.random.default_rng(1)
    x = rng.random((3000, 3))
    y = ((x[:, 0] < 0.6) & (x[:, 1] > 0.3)).astype(float)
    forest = boosted_trees.fit(x[:2000], y[:2000], [-1, 1, 0])
    assert ((forest.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.97
    grid = np.tile(x[:200, None], (1, 30, 1))
    grid[:, :, 0] = np.linspace(0, 1, 30)
    scores = forest.score(grid.reshape(-1, 3)).reshape(200, 30)
    assert (np.diff(scores, axis=1) <= 1e-12).all()


@pytest.mark.parametrize("block", [1, 100])
def test_benchmark_items_verbatim_and_edited(spark, block):
    item, other = words(40, 11), words(25, 12)
    edited = [w if i % 7 else "changed" for i, w in enumerate(item)]
    del edited[20]
    surround = " ".join(words(300, 13))
    texts = [*ODD, f"{surround} {' '.join(item)}. {surround}", f"{surround} {', '.join(edited)}", surround, " ".join(item[:8]), " ".join(other).upper()]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, " ".join(other)), (2, None), (3, "short")], "item_id long, text string")
    found = {(r.doc_id - len(ODD), r.item_id): r.score for r in
             decontamination.find_items(documents(spark, texts), benchmark, block=block).collect()}
    assert set(found) == {(0, 0), (1, 0), (4, 1)}
    assert found[0, 0] == found[4, 1] == 1 > found[1, 0]
    assert decontamination.find_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_edited_items_are_found_by_any_run_that_is_left(spark):
    item = words(15, 21)
    edited = [{7: "changed", 13: "altered"}.get(i, w) for i, w in enumerate(item)]
    around = words(100, 22)
    benchmark = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    for texts in ([edited], [edited, item]):  # alone, and beside a verbatim copy
        docs = documents(spark, [" ".join(around + t + around) for t in texts])
        found = {r.doc_id: round(r.score, 6) for r in decontamination.find_items(docs, benchmark).collect()}
        assert found == dict(enumerate([0.8, 1.0][:len(texts)]))


def test_search_equals_alignment_with_whole_documents():
    rng = np.random.default_rng(5)
    items = [(i, decontamination.words_of(" ".join(words(int(rng.integers(5, 40)), 50 + i)))) for i in range(30)]
    seeds = decontamination.Seeds(items, 3, 0.6)
    for _ in range(150):
        number, words_ = items[rng.integers(30)]
        copy = [w for w in words_ if rng.random() > 0.08 for w in [w, np.uint64(1)][:1 + (rng.random() < 0.15)]]
        around = decontamination.words_of(" ".join(words(60, int(rng.integers(1000)))))
        text = np.concatenate([around[:rng.integers(60)], np.array(copy, np.uint64), around])
        runs = set(decontamination.ngram_hashes(text, 3).tolist())
        wanted = {i: score / len(item) for i, item in items if runs & set(decontamination.ngram_hashes(item, 3).tolist())
                  and (score := decontamination.alignment(item, text)[0]) >= 0.6 * len(item)}
        assert {i: score for i, score, _ in seeds.search(text)} == wanted


def test_items_after_a_block_of_short_ones_are_found(spark):
    item = " ".join(words(12, 31))
    rows = [(0, item), (1, None), (2, "yes"), (3, "no"), (4, item)]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    found = decontamination.find_items(documents(spark, [item]), benchmark, block=1).collect()
    assert sorted(r.item_id for r in found) == [0, 4]
