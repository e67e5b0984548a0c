"""A small hand-written workbook and its landing rows, made up for the tests.

The sheet holds a preamble with blank rows, a header row with a date cell,
five data rows (one with a repeated cell, one with text numbers, one all
dashes), a merged footer, a million trailing empty rows and a second sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

FLAGSHIP = "Taxa de Respondidas em 5 dias Úteis"

HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<office:document-content xmlns:office="urn:oasis:names:tc:opendocument:xmlns:office:1.0" '
    'xmlns:table="urn:oasis:names:tc:opendocument:xmlns:table:1.0" '
    'xmlns:text="urn:oasis:names:tc:opendocument:xmlns:text:1.0" '
    'xmlns:dc="http://purl.org/dc/elements/1.1/"><office:body><office:spreadsheet>'
)
TAIL = "</office:spreadsheet></office:body></office:document-content>"


def s(text: str) -> str:
    return f'<table:table-cell office:value-type="string"><text:p>{text}</text:p></table:table-cell>'


def f(value: float, shown: str | None = None, repeat: int = 1) -> str:
    rep = f' table:number-columns-repeated="{repeat}"' if repeat > 1 else ""
    return (f'<table:table-cell{rep} office:value-type="float" office:value="{value}">'
            f'<text:p>{shown or value}</text:p></table:table-cell>')


EMPTY = "<table:table-cell/>"


def row(*cells: str) -> str:
    return "<table:table-row>" + "".join(cells) + "</table:table-row>"


def content_xml() -> str:
    sheet = ['<table:table table:name="SCM2019">']
    sheet.append(row(EMPTY, s("Indicadores de teste")))
    sheet.append('<table:table-row table:number-rows-repeated="2"><table:table-cell/></table:table-row>')
    sheet.append(row(EMPTY, s("Atualizado em 01/05/2019")))
    sheet.append('<table:table-row table:number-rows-repeated="4"><table:table-cell table:number-columns-repeated="9"/></table:table-row>')
    sheet.append(row(
        EMPTY, s("GRUPO ECONÔMICO"), s("VARIÁVEL"), s("2019-01"),
        '<table:table-cell office:value-type="date" office:date-value="2019-02-01"><text:p>01/02/2019</text:p></table:table-cell>',
        s("mar 2019/03"), s("2019-04"), s("2019-05"), s("Total"),
    ))
    alfa = ('<table:table-cell office:value-type="string"><office:annotation><text:p>nota</text:p>'
            '</office:annotation><text:p>ALFA</text:p></table:table-cell>')
    sheet.append(row(EMPTY, alfa, s(FLAGSHIP), f(80), f(88), f(66, repeat=2), EMPTY, f(300)))
    sheet.append(row(EMPTY, s("BETA<text:s/>S.A."), s(FLAGSHIP), f(50), f(40), s("ND"), f(90), EMPTY, f(180)))
    sheet.append(row(EMPTY, s("D'GAMA"), s(FLAGSHIP), f(0), f(20), f(30), f(10), EMPTY, f(60)))
    sheet.append(row(EMPTY, s("DELTA"), s("Quantidade"), f(7), EMPTY, s("1,5"), f(9), EMPTY, f(16)))
    sheet.append(row(EMPTY, s("EPSILON"), s(FLAGSHIP), s("-"), s("-"), s("-"), s("-")))
    sheet.append(row(
        EMPTY,
        '<table:table-cell table:number-columns-spanned="3" office:value-type="string"><text:p>Fonte: teste</text:p></table:table-cell>',
        '<table:covered-table-cell table:number-columns-repeated="2"/>',
    ))
    sheet.append('<table:table-row table:number-rows-repeated="1048560"><table:table-cell table:number-columns-repeated="9"/></table:table-row>')
    sheet.append("</table:table>")
    notes = ['<table:table table:name="Notas">', row(s("nota 1")), row(f(1)), "</table:table>"]
    return HEAD + "".join(sheet) + "".join(notes) + TAIL


def workbook_bytes(xml: str | None = None) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("mimetype", "application/vnd.oasis.opendocument.spreadsheet")
        z.writestr("content.xml", xml if xml is not None else content_xml())
    return buf.getvalue()


GOOD = "/landing/SCM/2019/SCM2019_XX.ods"
HTML = "/landing/SCM/2019/SCM2019_HTML.ods"
TRUNCATED = "/landing/SCM/2019/SCM2019_CUT.ods"
BROKEN_XML = "/landing/SCM/2019/SCM2019_XML.ods"
MISSING = "/landing/SCM/2019/SCM2019_MISSING.ods"


def landed_rows() -> list[tuple]:
    when = dt.datetime(2019, 5, 2)
    good = workbook_bytes()
    # Made-up bad payloads: an error page, a cut archive and a workbook with broken XML.
    html = b"<!DOCTYPE html><html><body>erro 500</body></html>"
    broken = workbook_bytes("<office:document-content><unclosed>")
    return [
        (GOOD, when, len(good), good),
        (HTML, when, len(html), html),
        (TRUNCATED, when, 40, good[:40]),
        (BROKEN_XML, when, len(broken), broken),
    ]


def manifest_rows() -> list[tuple]:
    when = dt.datetime(2019, 5, 3)
    paths = [GOOD, HTML, TRUNCATED, BROKEN_XML, MISSING]
    return [(i + 1, p, "SCM", 2019, when) for i, p in enumerate(paths)]


LANDED_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
MANIFEST_SCHEMA = "file_ord bigint, path string, service string, year int, listed_at timestamp_ntz"
