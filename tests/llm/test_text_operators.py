"""Packing, token counts, page text and WARC archives against the libraries and exact round trips."""

import zlib
from array import array

import pytest

from stratum.llm import html_text, packing, token_counts, warc
from stratum.llm.vocabularies import encoder, load_vocabulary

# Made up: special strings, odd blanks and letters whose lower case is unusual.
TEXTS = [
    None, "", " ", "\n", "a  b", "It's DON'T we'll 12,345 x_y", "<|endoftext|> hi", "</s> ▁x [INST]", "İstanbul ΣΑΣ", "tab\tb \x1c c\xa0d",
    "“Quote” — straße…", "word " * 9000, "same text", "same text",
]


def rows(spark, texts=TEXTS, schema="doc_id long, text string, ids string"):
    """Documents with an extra column whose name clashes with an output column, and a repeated and a null id."""
    ids = [*range(len(texts) - 2), 0, None] if len(texts) > 2 else list(range(len(texts)))
    return spark.createDataFrame([(i, t, "x") for i, t in zip(ids, texts, strict=True)], schema)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_words_give_the_ids_of_the_library(name):
    tokens = encoder(load_vocabulary(name))
    for text in filter(None, [*TEXTS, "Plain words, plain words; and (more) of them."]):
        expected = tokens.library.encode(text, add_special_tokens=False).ids if name.endswith("json") else tokens.library.encode(text)
        assert tokens.count(text) == len(expected), text[:40]
        if name.endswith("json"):
            assert tokens.ids(text) == array("I", expected).tobytes()


def test_every_token_is_packed_once(spark):
    vocabulary = load_vocabulary("word_bpe_49k.json")
    pieces = packing.pack(rows(spark), vocabulary, window=64).collect()
    tokens = encoder(vocabulary)
    expected = sorted(tokens.ids(text or "") + (2).to_bytes(4, "little") for text in TEXTS)
    docs, current = [], None
    for piece in sorted(pieces, key=lambda p: (p.doc_id is None, p.doc_id or 0, p.doc_tokens, p.start)):
        current = bytes(piece.ids) if piece.start == 0 else current + bytes(piece.ids)
        if len(current) == 4 * piece.doc_tokens:
            docs.append(current)
    assert sorted(docs) == expected
    filled = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == filled.get(piece.sequence_id, 0)
        filled[piece.sequence_id] = piece.offset + piece.length
    assert all(size == 64 or size & (size - 1) == 0 or size >= 0.99 * 64 for size in filled.values())


def test_best_fit_takes_the_tightest_window():
    windows = packing.OpenWindows(16)
    for sequence, capacity in enumerate([3, 9, 6, 16, 6]):
        windows.add(sequence, capacity)
    assert [windows.tightest(size) for size in (5, 5, 5, 10, 10, 3)] == [(4, 6), (2, 6), (1, 9), (3, 16), None, (0, 3)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, load_vocabulary("word_bpe_49k.json")).count() == 0
    assert html_text.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_counts_come_from_the_cache(spark, tmp_path):
    vocabulary, cache = load_vocabulary("piece_bpe_32k.model"), str(tmp_path / "cache")
    tokens = encoder(vocabulary)
    expected = sorted((len((t or "").encode()), len(tokens.library.encode(t or ""))) for t in TEXTS)
    for _ in range(2):
        counts = token_counts.count_tokens(rows(spark), vocabulary, cache)
        assert sorted((r.n_bytes, r.n_tokens) for r in counts.collect()) == expected
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})


PAGE = """<html><head><title>t</title></head><body class="home nav-open"><header><h1>Site</h1></header><div id=menu><a href=x>Home</a></div>
<div class="cookie-notice">We use cookies, ok</div><div class="content"><h2>Head &amp; tail</h2><p>First, para&nbsp;one, with text that is
 long enough.</p><div>Loose <b>bold</b> text</div><ul><li>one<li>two</ul><script>if(a<b){"</p>"}</script><p>Second.<!-- x --></div>
<div class=comments><p>I, like, this, a, lot, and, more, text, so, much, more, than, the, article</p></div><aside>side</aside>
<form>x</form><footer>foot</footer></body></html>"""


def test_main_text(spark):
    expected = ["Head & tail", "First, para one, with text that is long enough.", "Loose bold text", "one", "two", "Second."]
    assert html_text.main_text(PAGE).split("\n") == expected
    assert [html_text.main_text(h) for h in (None, "", "only text &lt;b&gt;", "<nav>menu</nav>")] == ["", "", "only text <b>", ""]
    pages = spark.createDataFrame([(1, None, PAGE, "x"), (1, "u", None, "x"), (None, "u", "<p>" + "word " * 50000, "x")], "page_id long, url string, html string, text string")
    assert sorted(len(r.text) for r in html_text.extract(pages).collect()) == [0, len("\n".join(expected)), 249999]


@pytest.mark.parametrize("page", [
    '<div class="layout has-sidebar"><article>{}</article><div class="sidebar">Side</div></div>',
    '<div class="content hidden-print">{}</div><div class="site-footer">Foot</div>',
    '<div class="overlay"><div class="nav"><a href=x>Home</a></div><main>{}</main></div>',
    '<div id="side">{}</div><div class="comments"><p>I, like, this, a, lot, and, more, than, the, text</p></div>',
    '<article>{}</article><div class="sidebar"><article><p>Another, teaser, with, commas</p></article></div>',
])
def test_text_in_wrappers_with_misleading_names_stays(page):
    text = ["A first, longer paragraph of the page's text.", "A second one, side effects included."]
    assert html_text.main_text(page.format(f'<p>{text[0]}</p><p id="side-effects">{text[1]}</p>')).split("\n") == text


def test_short_sections_and_columns_stay_without_an_article_element():
    long, short = "A long paragraph, with commas, and more, of them, " * 9, "A short section."
    column = "<div><div><p>{}</p></div></div>"
    links = "<div><a href=x>One page</a> <a href=y>Another page</a></div>"
    for page, expected in (
        (f"<div><div>{f'<p>{long}</p>' * 9}</div><div>{short}</div>{links}</div>", [long.strip()] * 9 + [short]),
        (f"<div>{column.format(long)}{column.format(long + 'end')}{column.format(short)}{links}</div>", [long.strip(), long + "end", short]),
    ):
        assert html_text.main_text(page).split("\n") == expected


def test_archives_round_trip(spark, tmp_path):
    shared, own = b"shared " * 200, "é".encode() * 700
    pages = spark.createDataFrame(
        [(1, "http://a", shared, 0), (2, None, shared, 0), (3, "http://b c\n", own, 0), (4, "u", b"short", 0), (5, "u", b"short", 0), (6, "u", None, 0), (None, "u", shared, 0)],
        "page_id long, url string, payload binary, digest int",
    )
    found = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 2, 1400), 2: ("response", None, 1400), 3: ("response", None, 1400), 4: ("response", None, 5),
        5: ("response", None, 5), 6: ("response", None, 0), None: ("response", None, 1400),
    }
    assert bytes(found[2].payload) == shared and found[1].payload is None and found[1].payload_digest == found[2].payload_digest


def test_damaged_archives_are_refused(tmp_path):
    member = warc.record(1, "u", b"payload")
    assert warc.parse_record(zlib.decompress(member, 31))[:5] == (1, "u", "response", None, 7)
    path = tmp_path / "cut.gz"
    path.write_bytes(member + member[:-9])
    with path.open("rb") as file, pytest.raises(warc.ArchiveError):
        list(warc.members(file))
    with pytest.raises(warc.ArchiveError):
        warc.parse_record(zlib.decompress(member, 31).replace(b"payload\r\n", b"PAYLOAD\r\n"))


def test_missing_records_and_wrong_revisits_are_refused(spark, tmp_path):
    # Made-up archive; its revisit states the digest of the payload given.
    def read(payload, count):
        path = tmp_path / f"{payload.decode()}.warc.gz"
        path.write_bytes(warc.record(2, "u", b"shared") + warc.record(1, "v", payload, refers_to=2))
        return warc.read_archives(spark.createDataFrame([(str(path), count)], "path string, records long")).count()

    assert read(b"shared", 2) == 2
    with pytest.raises(warc.ArchiveError, match="page 2 does not hold"):
        read(b"other", 2)
    with pytest.raises(Exception, match="has 2 records instead of 3"):
        read(b"shared", 3)
