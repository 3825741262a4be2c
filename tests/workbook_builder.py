"""Helpers for building small xlsx test workbooks. All names and values are synthetic."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

VACANCY_SHEET = "Table 1.1.1"
RENT_SHEET = "Table 1.1.2"
UNITS_SHEET = "Table 1.1.3"


def build_city_sheets(
    zones: dict[str, tuple], bedroom_types=("Total",)
) -> dict[str, list[list]]:
    """Build valid vacancy, rent and units sheets from each zone's three (Oct-24, Oct-25) pairs."""

    def build_sheet(metric_index: int, build_block) -> list[list]:
        width = len(build_block(None, None))
        return [
            ["A title"],
            [],
            [
                None,
                *(
                    cell
                    for label in bedroom_types
                    for cell in [label] + [None] * (width - 1)
                ),
            ],
            ["Zone", *build_block("Oct-24", "Oct-25") * len(bedroom_types)],
            *(
                [zone, *build_block(*metrics[metric_index]) * len(bedroom_types)]
                for zone, metrics in zones.items()
            ),
            ["Source: made up"],
        ]

    return {
        VACANCY_SHEET: build_sheet(
            0, lambda previous, current: [previous, "a", current, "b", "↑"]
        ),
        RENT_SHEET: build_sheet(
            1, lambda previous, current: [previous, "c", current, "d"]
        ),
        UNITS_SHEET: build_sheet(2, lambda previous, current: [previous, current]),
    }


def sheet_rows(path: str, sheets: dict[str, list[list]]) -> list[tuple]:
    """Convert sheets to rows of the ``sheet_rows`` table."""
    return [
        (
            path,
            name,
            row_index,
            isinstance(next(iter(row), None), str),
            [_text(cell) for cell in row],
        )
        for name, rows in sheets.items()
        for row_index, row in enumerate(rows)
    ]


def build_workbook(sheets: dict[str, list[list]], *, inline: bool = False) -> bytes:
    """Serialize sheets to xlsx, storing text inline or in the shared strings table."""
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        text_xml = f'<t xml:space="preserve">{escape(value)}</t>'
        if inline:
            return f'<c r="{address}" t="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        non_null = (
            (index, value) for index, value in enumerate(values) if value is not None
        )
        cells = "".join(
            render_cell(f"{_column_letters(index)}{row_number}", value)
            for index, value in non_null
        )
        return f'<row r="{row_number}">{cells}</row>'

    sheet_xml = {
        name: "".join(
            render_row(row_number, values)
            for row_number, values in enumerate(rows, start=1)
        )
        for name, rows in sheets.items()
    }
    return build_raw_workbook(sheet_xml, "".join(shared_strings))


def build_raw_workbook(
    sheet_xml: dict[str, str], shared_strings_xml: str = ""
) -> bytes:
    """Build an xlsx archive from each sheet's row XML. Parts are numbered in reverse order."""
    parts = {
        name: f"sheet{len(sheet_xml) - index}.xml"
        for index, name in enumerate(sheet_xml)
    }
    entries = "".join(
        f'<sheet name={quoteattr(name)} r:id="{part}"/>' for name, part in parts.items()
    )
    relationships = [
        (part, "worksheet", f"/xl/worksheets/{part}") for part in parts.values()
    ]
    if shared_strings_xml:
        relationships.append(("text", "sharedStrings", "sharedStrings.xml"))
    members = {
        "_rels/.rels": _links([("main", "officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{entries}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _links(relationships),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for name, part in parts.items():
        members[f"xl/worksheets/{part}"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_xml[name]}</sheetData></worksheet>'
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def write_delivery(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def _links(relationships: list[tuple[str, str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _text(cell) -> str | None:
    return None if cell is None else str(cell)
