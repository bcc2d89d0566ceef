"""Tests for corpus ingestion, chunking and summarization. The pages and corrupt files built here are synthetic."""

import html
import io
import json
import zipfile
import zlib
from collections import Counter, defaultdict

import regex

from lakewright.plans.documents import chunks, corpus, layout, summaries
from lakewright.sources.commits import read_committed_table
from lakewright.sources.formats import read_export
from lakewright.sources.office import TextLine, extract_pdf_content_streams
from tests.brute_force import ReferencePageParser, split_words
from tests.support import (
    assert_rows,
    create_objects_df,
    read_records,
    create_table_df,
    write_tables,
)


def test_corpus_matches_reference_parser(spark, tables):
    expected = {}
    for page in sorted(read_records(tables, "pages"), key=lambda page: page["page_id"]):
        if page["url"] is not None and (
            text := ReferencePageParser(page["html"] or "").text
        ):
            name = (
                regex.sub(
                    r"[^\p{L}\p{N}_.-]", "_", regex.sub("^https?://", "", page["url"])
                )[:250]
                + ".txt"
            )
            expected.setdefault(name, (name, page["page_id"], text))
    assert_rows(corpus.page_corpus_ingest(spark, tables), expected.values())


def test_stored_documents_are_never_overwritten(spark, tmp_path):
    def ingest(*pages):
        records = [dict(zip(("page_id", "url", "html"), page)) for page in pages]
        return corpus.ingest_pages(
            create_table_df(spark, "pages", records), str(tmp_path)
        )

    initial_pages = [(5, "http://a/b", "five"), (4, "https://a?b", "<p>four")]
    invalid_pages = [(3, "a b", "<br>"), (2, None, "x"), (1, "c", None)]
    ingest(*initial_pages, *invalid_pages)
    documents_df = ingest(
        *initial_pages, *invalid_pages, (0, "a/b", "zero"), (9, "A/b", "nine")
    )
    assert_rows(documents_df, [("a_b.txt", 4, "four"), ("A_b.txt", 9, "nine")])
    written = {path.name: path.read_text() for path in (tmp_path / "objects").iterdir()}
    assert written == {"a_b.txt": "four", "A_b.txt": "nine"}
    quarantined_df = read_committed_table(spark, f"{tmp_path}/quarantine").select(
        "page_id", "reason"
    )
    assert_rows(quarantined_df, [(3, "no text"), (2, "no address"), (1, "no markup")])


def test_fixed_size_chunks_count_code_points(spark):
    texts = ["𝒵é\n\r 𝒵a", "", None, "   "]
    docs_df = create_table_df(
        spark,
        "documents",
        [{"doc_id": key, "text": text} for key, text in enumerate(texts)],
    )
    assert_rows(
        chunks.chunk_documents(docs_df, 3),
        [(0, 0, "𝒵é\n"), (0, 1, "\r 𝒵"), (0, 2, "a"), (3, 0, "   ")],
    )


def test_write_paragraphs_is_idempotent(spark, tmp_path):
    contents = {"b/é 1.txt": "a\n\n \n\n\nb\r\n\r\nc\n\na", "bad.txt": b"\xff"}
    books_df = create_objects_df(spark, contents, metadata='{"title": "T"}')
    for _ in range(2):
        chunks.write_paragraphs(books_df, str(tmp_path))
    texts = dict(enumerate(["a", "\nb\r\n\r\nc", "a"], 1))
    expected = [
        ("b/é 1.txt", n, f"b/é 1_00000{n}.txt", None, "T", text)
        for n, text in texts.items()
    ]
    assert_rows(chunks.read_paragraphs(spark, str(tmp_path)), expected)
    assert len(list((tmp_path / "objects" / "b").iterdir())) == 3
    assert_rows(read_committed_table(spark, f"{tmp_path}/undecodable"), [("bad.txt",)])


def test_page_chunks_match_reference_parser(spark, tables, tmp_path):
    malformed_html = "lead<DIV id='a>b'><pre>x</pre><P>one<BR/>t<em>w</em>o &lt;p&gt;<p>&nbsp;</p>tail<link><h7>z"
    pages = [
        *read_records(tables, "pages"),
        {"page_id": -1, "url": None, "html": malformed_html},
    ]
    expected = []
    for page in pages:
        blocks = ReferencePageParser(page["html"] or "").blocks
        expected += [
            (page["page_id"], index, *block, page["url"], len(blocks))
            for index, block in enumerate(blocks)
        ]
    assert [row[2:4] for row in expected[-4:]] == [
        (None, "lead"),
        ("div", "x"),
        ("p", "one two <p>"),
        (None, "tailz"),
    ]
    assert_rows(
        chunks.chunk_page_elements(spark, write_tables(tmp_path, pages=pages)), expected
    )


def pdf(
    *page_streams: bytes, size: bytes = b"0 0 612 792", last_size: bytes = b""
) -> bytes:
    """Build a PDF with its pages stored in reverse, so that only the page tree gives their order."""
    page_refs = b" ".join(b"%d 0 R" % (10 + page) for page in range(len(page_streams)))
    parts = [
        b"%PDF-1.4",
        b"1 0 obj <</Type/Catalog/Pages 2 0 R>> endobj",
        b"2 0 obj <</MediaBox [%s]" % size,
    ]
    parts.append(b"/Kids [%s]>> endobj" % page_refs)
    for page, commands in reversed(list(enumerate(page_streams))):
        media_box = (
            b"/MediaBox[%s]" % last_size
            if last_size and page == len(page_streams) - 1
            else b""
        )
        parts.append(
            b"%d 0 obj <</Type/Page%s/Contents %d 0 R>> endobj"
            % (10 + page, media_box, 50 + page)
        )
        stream = b"stream\n%s\nendstream" % zlib.compress(commands)
        parts.append(b"%d 0 obj <</Filter/FlateDecode>>%s endobj" % (50 + page, stream))
    return b"\n".join([*parts, b"trailer <</Root 1 0 R>>", b"%%EOF"])


def docx(body: str) -> bytes:
    buffer = io.BytesIO()
    namespace = "http://schemas.openxmlformats.org/wordprocessingml/2006/main"
    with zipfile.ZipFile(buffer, "w") as archive:
        document = f'<document xmlns="{namespace}" xmlns:w="{namespace}"><body>{body}</body></document>'
        archive.writestr("word/document.xml", document)
    return buffer.getvalue()


def drawing(*text_runs: tuple) -> bytes:
    """Build a PDF content stream that draws (font size, left edge, baseline, text) tuples in reverse order."""
    commands = (
        f"BT /F1 {size} Tf {x} {y} Td ({text}) Tj ET"
        for size, x, y, text in reversed(text_runs)
    )
    return "\n".join(commands).encode("cp1252")


def test_layout_chunks_respect_spacing_font_size_columns_and_structure(spark, tmp_path):
    first_page = drawing(
        *[(8, 72, 762, "running head"), (18, 72, 720, "Title")],
        *[(10, 84, 690, r"one \(1\) \\"), (10, 72, 678, "“café”.")],
        *[(10, 72, 640, "second"), (10, 320, 720, "block.")],
        *[(9, 320, 680, "a"), (9, 400, 680, "b"), (9, 320, 669, "1")],
        *[
            (9, 400, 669, "2"),
            (8, 320, 630, "A note."),
            (10, 320, 600, "Ends here."),
            (8, 296, 30, "- 1 -"),
        ],
    )
    docx_body = """<p><pPr><pStyle w:val="Heading1"/></pPr><r><t>Top</t></r></p><p/>
        <p><pPr><numPr/></pPr><r><t>it</t></r><r><t>em 霧</t><br w:type="page"/></r></p>
        <tbl><tr><tc><p><r><t>a</t></r></p></tc><tc><p><r><t>b</t></r></p></tc></tr></tbl>"""
    valid_pdf = pdf(first_page, drawing((10, 72, 720, "overleaf")))
    kerned_pdf = pdf(first_page, b"BT [(a)] TJ ET")
    unreadable = {
        "cut.pdf": valid_pdf[:-9],
        "absent.docx": None,
        "c.txt": "x",
        "kerned.pdf": kerned_pdf,
    }
    contents = {"a.tmp": valid_pdf, "b.pdf": docx(docx_body)} | unreadable
    files_df = create_objects_df(
        spark, contents, metadata='{"author": "A", "title": "T"}'
    )
    chunks_df = layout.write_layout_chunks(files_df, str(tmp_path))
    expected = [
        ("a.tmp", 2, 0, 1, "heading", "Title", "Title", 9),
        ("a.tmp", 2, 1, 1, "text", "one (1) \\ “café”.", "Title", 9),
        ("a.tmp", 2, 2, 1, "text", "second block.", "Title", 9),
        ("a.tmp", 2, 3, 1, "table", "a\tb\n1\t2", "Title", 9),
        ("a.tmp", 2, 4, 1, "text", "A note.", "Title", 9),
        ("a.tmp", 2, 5, 1, "text", "Ends here.", "Title", 9),
        ("a.tmp", 2, 6, 2, "text", "overleaf", "Title", 9),
        ("a.tmp", 2, 7, 1, "head", "running head", None, 9),
        ("a.tmp", 2, 8, 1, "foot", "- 1 -", None, 9),
        ("b.pdf", None, 0, None, "heading", "Top", "Top", 3),
        ("b.pdf", None, 1, None, "text", "item 霧", "Top", 3),
        ("b.pdf", None, 2, None, "table", "a\tb", "Top", 3),
    ]
    assert_rows(
        chunks_df.filter("author = 'A' AND title = 'T'").drop(
            "file_id", "author", "title"
        ),
        expected,
    )
    assert_rows(
        read_committed_table(spark, f"{tmp_path}/quarantine").select("object_name"),
        [(name,) for name in unreadable],
    )


def count_document_words(content: bytes) -> Counter:
    """Count the occurrences of each word in a sample PDF or DOCX file, ignoring layout."""
    if content.startswith(b"PK"):
        body = zipfile.ZipFile(io.BytesIO(content)).read("word/document.xml").decode()
        return Counter(
            html.unescape(regex.sub("<[^>]*>", "", body.replace("</w:p>", " "))).split()
        )
    streams = regex.findall(
        rb"(?s)(FlateDecode)? >>\nstream\n(.*?)\nendstream", content
    )
    commands = b"\n".join(
        zlib.decompress(data) if deflated else data for deflated, data in streams
    ).decode("cp1252")
    strings = regex.findall(r"Td \((.*)\) Tj", commands)
    return Counter(regex.sub(r"\\(.)", r"\1", " ".join(strings)).split())


def pdf_chunks(content: bytes) -> list[tuple]:
    """Chunk a sample PDF line by line and return (kind, text, first page, page count) for each chunk."""
    pages = list(extract_pdf_content_streams(content))
    rows = defaultdict(list)
    for page in pages:
        for size, x, y, text in regex.findall(
            r"([\d.]+) Tf ([\d.]+) ([\d.]+) Td \((.*)\) Tj", page.text
        ):
            cell = float(x), regex.sub(r"\\(.)", r"\1", text), float(size)
            rows[page.page, float(x) >= 306, -float(y)].append(cell)
    body, headers_and_footers, prev = [], [], None
    for (*column, neg_y), cells in sorted(rows.items()):
        text = "\t".join(cell[1].strip() for cell in sorted(cells))
        size = cells[0][2]
        if not 50 < -neg_y < 742:
            headers_and_footers.append(
                ["head" if -neg_y > 50 else "foot", text, column[0]]
            )
            continue
        style = "table" if len(cells) > 1 else "heading" if size > 12 else "text", size
        can_merge = prev and (
            neg_y - prev[2] <= 1.5 * size
            if column == prev[1]
            else not body[-1][1].endswith(".")
        )
        if can_merge and style == prev[0]:
            body[-1][1] += ("\n" if len(cells) > 1 else " ") + text
        else:
            body.append([style[0], text, column[0]])
        prev = style, column, neg_y
    return [
        (*chunk, len(pages)) for chunk in body + headers_and_footers if chunk[1].strip()
    ]


def test_layout_uses_per_page_dimensions(spark, tmp_path):
    portrait = drawing(
        (8, 72, 800, "head"),
        *((10, 72, 780 - 12 * line, f"line{line}.") for line in range(7)),
    )
    landscape = drawing(
        (10, 400, 300, "left."),
        (10, 500, 500, "right"),
        (8, 72, 560, "top"),
        (8, 72, -9, "below"),
    )
    files_df = create_objects_df(
        spark,
        {
            "a.pdf": pdf(
                portrait,
                b"",
                landscape,
                size=b"0 0 595.3 841.9",
                last_size=b"0 0 842 595",
            )
        },
    )
    actual = (
        layout.write_layout_chunks(files_df, str(tmp_path))
        .filter("page_count = 3")
        .orderBy("chunk_no")
        .collect()
    )
    body = [
        ("text", " ".join(f"line{line}." for line in range(7))),
        ("text", "left."),
        ("text", "right"),
    ]
    headers_and_footers = [("head", "head"), ("head", "top"), ("foot", "below")]
    assert [(row.kind, row.chunk_text) for row in actual] == body + headers_and_footers


def test_layout_chunks_preserve_all_words_and_author(spark, tables, tmp_path):
    word_counts, authors = defaultdict(Counter), {}
    actual = (
        layout.pdf_layout_chunks(spark, tables, output=str(tmp_path))
        .filter("page_no IS NOT NULL")
        .collect()
    )
    pdfs = [
        file
        for file in read_records(tables, "office_files")
        if b"%%EOF" in (file["content"] or b"")
    ]
    expected = [
        (file["file_id"], i, *chunk)
        for file in pdfs
        for i, chunk in enumerate(pdf_chunks(file["content"]))
    ]
    assert_rows([(*row[:2], *row[3:]) for row in actual], expected)
    for chunk in read_export(spark, f"{tmp_path}/chunks").collect():
        word_counts[chunk.file_id].update(chunk.chunk_text.split())
        authors[chunk.file_id] = chunk.author
    quarantined_ids = {
        row.file_id
        for row in read_committed_table(spark, f"{tmp_path}/quarantine").collect()
    }
    assert word_counts and quarantined_ids
    for record in read_records(tables, "office_files"):
        content = record["content"] or b""
        file_id = record["file_id"]
        is_complete = content.rstrip().endswith(b"%%EOF") or zipfile.is_zipfile(
            io.BytesIO(content)
        )
        assert (file_id not in quarantined_ids) == is_complete
        assert word_counts[file_id] == (
            Counter() if file_id in quarantined_ids else count_document_words(content)
        )
        assert file_id not in authors or authors[file_id] == json.loads(
            record["metadata"] or "{}"
        ).get("author")


def test_layout_chunks_support_custom_parsers(spark, tmp_path):
    parsers = {
        ".md": lambda content: [
            TextLine(1, line, "text") for line in content.decode().splitlines()
        ],
        ".pdf": lambda content: [
            TextLine(1, word, None, 72, y, 10)
            for word, y in [("low", 688), ("high", 700)]
        ],
    }
    chunks_df = layout.write_layout_chunks(
        create_objects_df(spark, {"a.md": "x\ny", "b.pdf": ""}), str(tmp_path), parsers
    )
    assert_rows(
        chunks_df.select("chunk_no", "chunk_text"),
        [(0, "x"), (1, "y"), (0, "high low")],
    )


def test_default_summaries_are_extractive(spark, tables):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_records(tables, "documents")
        if split_words(row["text"] or "")
    }
    actual = summaries.document_summaries(spark, tables).collect()
    assert sorted(row.doc_id for row in actual) == sorted(texts)
    for doc_id, prompt_chars, summary, error in actual:
        assert prompt_chars > len(texts[doc_id]) and error is None
        assert summary and all(word in texts[doc_id] for word in summary.split())
    assert sum(len(row.summary) for row in actual) < sum(map(len, texts.values())) / 3


def test_summary_rerun_retries_only_failed_documents(spark, tmp_path):
    def load_ascii_only_model():
        return lambda prompts: [
            prompt.encode("ascii").decode().upper() for prompt in prompts
        ]

    (tmp_path / "prompt.txt").write_text("{doc_id}: {text}")
    texts = ["{a}", "é", " ", None, "long " * 50_000 + "end"]
    docs_df = create_table_df(
        spark,
        "documents",
        [{"doc_id": key, "text": text} for key, text in enumerate(texts)],
    )
    succeeded = [(0, "0: {A}"), (4, f"4: {texts[4].upper()}")]
    first_run_df = summaries.summarize_documents(
        docs_df, str(tmp_path), load_ascii_only_model
    )
    assert_rows(first_run_df.select("doc_id", "summary"), [*succeeded, (1, None)])
    assert (
        first_run_df.filter("doc_id = 1").first().error.startswith("UnicodeEncodeError")
    )
    assert_rows(
        summaries.summarize_documents(docs_df, str(tmp_path), load_ascii_only_model),
        first_run_df,
    )
    resumed_df = summaries.summarize_documents(docs_df, str(tmp_path), lambda: list)
    assert_rows(
        resumed_df.drop("prompt_chars"),
        [(*row, None) for row in [*succeeded, (1, "1: é")]],
    )
