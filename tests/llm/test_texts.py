"""Quality rules, site lines, tokens, licences and URLs on small invented texts."""

from __future__ import annotations

import random
import textwrap
from collections import Counter

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm import bpe, licenses, quality, site_lines, tokens, urls
from ledgerflow.llm.bpe import SPLIT_PATTERN, EditableEncoding, text_encoder
from ledgerflow.tables import read_table

PROSE = " ".join(f"word{i}" for i in range(60))
ODD_TEXTS = [None, "", " ", "\n\n", "a", "it's  3 o'clock\r\n", "é 你好 \U0001f600", "<|endoftext|>x", "x" * 3000, "the same\n" * 300, " \t ", "the end "]


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts, with columns named like those the operators make."""
    rows = [(i, text, "s", 1, 2) for i, text in enumerate([*ODD_TEXTS, PROSE, PROSE])]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens int, failed int")


def by_id(frame, key="doc_id"):
    return {row[key]: row for row in frame.collect()}


def read(name):
    with open(tokens.tokenizer_path(name), "rb") as file:
        return file.read()


def test_measurements():
    text = b"a b c\na b c\n\n a b c # d"
    assert quality.measure(text) == (11, 11, 1, 3, 1, 9)
    assert quality.measure(b"a a a a") == (4, 4, 0, 1, 0, 4)
    assert quality.measure(b"") == (0, 0, 0, 0, 0, 0)


def test_policies_and_effects(docs):
    ledger = quality.quality_ledger(docs)
    kept = by_id(ledger.select("doc_id", quality.passes("prose-1").alias("kept")))
    assert [i for i, row in kept.items() if row.kept] == [12, 13]
    effects = by_id(quality.rule_effects(ledger, "base-1"), "rule")
    assert effects["few_words"].failing == 11 and effects["few_words"].rejected_by_it_alone == 11
    assert effects["repeated_phrases"].rejected_by_it_alone == 1
    assert quality.quality_ledger(docs.limit(0)).count() == 0


def test_site_lines(spark):
    rows = [(i, "a" if i < 20 else "b", f"menu\nown {i}\n\nmenu") for i in range(40)] + [(40, None, "menu"), (41, "a", None), (42, "a", "")]
    docs = spark.createDataFrame([*rows, *((50 + i, "b", f"text {i}") for i in range(400))], "doc_id long, source string, text string")
    found = by_id(site_lines.drop_boilerplate(docs, ratio=0.5, least_pages=10))
    assert found[3].text == "own 3\n"
    assert found[23].text == "menu\nown 23\n\nmenu"  # on few of b's pages
    assert found[40].text == "menu" and found[41].text is None and found[42].text == ""
    assert len(found) == 443


def test_lines_of_small_sites(spark):
    """A menu on every page goes however few there are; copies of one page prove nothing."""
    rows = [("a", f"menu\nown {i}") for i in range(4)] + [("b", "one page\ncopied")] * 5 + [("c", f"text {i}\n{'rare' if i < 4 else i}") for i in range(60)]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, source string, text string")
    found = by_id(site_lines.drop_boilerplate(docs))
    assert [found[i].text for i in range(len(rows))] == [f"own {i}" for i in range(4)] + [text for _, text in rows[4:]]


def test_removed_lines_against_counting_pages(spark, small):
    docs = [row for row in read_table(spark, small, "documents").collect()]
    pages = {}
    for row in docs:
        pages.setdefault(row.source, set()).add(row.text)
    shared = {source: Counter(line for text in texts for line in {part.strip(" \t\r") for part in (text or "").split("\n")} if line) for source, texts in pages.items()}
    for row in site_lines.documents_without_boilerplate(spark, small).collect():
        text = next(doc.text for doc in docs if doc.doc_id == row.doc_id)
        common = lambda line: shared[row.source][line.strip(" \t\r")] >= max(site_lines.LEAST_PAGES, site_lines.BOILERPLATE_RATIO * len(pages[row.source]) + 1e-9)
        lines = (text or "").split("\n")
        assert row.n_removed == sum(map(common, lines))
        assert row.text == (None if text is None else "\n".join(line for line in lines if not common(line)))


def test_tokens_match_the_libraries(docs):
    path = tokens.tokenizer_path(tokens.RANKS_FILE)
    ranks = text_encoder(read(tokens.RANKS_FILE)).vocabulary.ids
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = tokens.encode(docs, path)
    decoded = by_id(tokens.decode(encoded, path))
    counted = by_id(tokens.token_counts(docs, tokens.tokenizer_path(tokens.TOKENIZER_FILE), limit=5))
    other = Tokenizer.from_file(tokens.tokenizer_path(tokens.TOKENIZER_FILE))
    for number, row in by_id(encoded).items():
        text = ([*ODD_TEXTS, PROSE, PROSE])[number] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(decoded[number].decoded) == text.encode()
        ids = other.encode(text, add_special_tokens=False).ids
        assert counted[number].n_tokens == len(ids)
        cut = text.encode()[:counted[number].limit_bytes]
        assert cut == b"".join(text_encoder(read(tokens.TOKENIZER_FILE)).vocabulary.tokens[i] for i in ids[:5])
    assert tokens.encode(docs.limit(0), path).count() == 0


def test_special_tokens_stay_known_when_pieces_are_forgotten(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_PIECES", 4)
    encoder = bpe.TextEncoder(bpe.parse_vocabulary(read("byte_bpe_50k.json")))
    text = "<|endoftext|>".join(f"word{i}" for i in range(30))
    ids = [number for piece in encoder.piece_ids(text) for number in piece]
    assert ids.count(50256) == 29


def test_edits_reencode_only_their_surroundings():
    encoder = text_encoder(read(tokens.RANKS_FILE))
    rng = random.Random(5)
    parts = ["a", "the", " ", "  ", "\n", "'", "'re", "s", "1", "é", "!", "\t"]
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=8))
        edited = EditableEncoding(encoder, text)
        start = rng.randint(0, len(text))
        stop = rng.randint(start, len(text))
        new = "".join(rng.choices(parts, k=rng.randint(0, 3)))
        edited.replace(start, stop, new)
        assert edited.ids == EditableEncoding(encoder, text[:start] + new + text[stop:]).ids
    assert EditableEncoding(encoder, PROSE).append(" more") <= 3


def test_licenses(spark):
    mit = (licenses.Path(licenses.__file__).parent / "MIT.txt").read_text()
    texts = ["Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,"), mit + "more", "Intro\nReleased under the MIT licence!\n", None, "...", ""]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), licenses.known_licenses()))
    assert [found[i].license for i in range(6)] == ["MIT", None, None, None, None, None]
    assert found[2].notices == ["MIT"] and found[3].notices == [] and found[4].digest is None


def test_usual_license_files(spark):
    """Licence files with title, an invented holder and other line breaks."""
    folder = licenses.Path(licenses.__file__).parent
    titles = {"MIT": "MIT License", "ISC": "ISC License", "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License"}
    names = sorted(path.stem for path in folder.glob("*.txt"))
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", *titles} <= set(names)
    texts = []
    for name in names:
        text = (folder / f"{name}.txt").read_text()
        if name in titles:
            for width in range(40, 100):
                wrapped = "\n\n".join(textwrap.fill(part, width) for part in text.split("\n\n"))
                texts += [(name, f"{titles[name]}\n\nCopyright (c) 2020, Jane Roe\nAll rights reserved.\n\n{wrapped}"), (name, f"Copyright Jane Roe\n\n{wrapped.upper()}")]
        else:
            texts += [(name, text), (name, text.upper())]
    texts.append((None, "MIT License"))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = by_id(licenses.scan_licenses(docs, licenses.known_licenses()))
    assert [found[i].license for i in range(len(texts))] == [name for name, _ in texts]


def test_url_rules(spark):
    cases = {"http://A.Example.org/es/x?y": ("a.example.org", "/es/x", "example.org/es/"), "https://x.org/q": ("x.org", "/q", "org/"),
             "http://xorg/es/": ("xorg", "/es/", None), "x.org/es": ("", "", None), "http://b.com#/fr/": ("b.com", "", None),
             "http://b.com/de/1": ("b.com", "/de/1", "com/de/"), None: ("", "", None), "": ("", "", None), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1")}
    pages = spark.createDataFrame([(i, url, "h") for i, url in enumerate(cases)], "page_id long, url string, host string")
    found = by_id(urls.filter_urls(pages, urls.RULES), "page_id")
    for number, expected in enumerate(cases.values()):
        assert (found[number].host, found[number].path, found[number].rule) == expected
        assert found[number].verdict in ("allow", "block")
    assert urls.filter_urls(pages.limit(0), urls.RULES).count() == 0


def test_url_model_on_held_out_urls(spark):
    """Invented URLs: blocked ones are long and full of digits."""
    rows = [(f"http://site{i % 7}.com/{'9' * (20 if i % 2 else 1)}{i}", float(i % 2)) for i in range(600)]
    described = urls.described(spark.createDataFrame(rows, "url string, label double"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(4)) == 0
    judged = urls.UrlModel(described.where(~held_out)).judge(described.where(held_out))
    right = judged.select(F.avg(((F.col("judged") == "block") == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95
