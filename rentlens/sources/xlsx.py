"""Read raw cell values from an xlsx archive. The values are interpreted downstream in Spark.

This module is serialized by value and runs inside tasks, so it imports only the standard library.
"""

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

# A cell's text, or its shared string index if the shared strings table is not held in memory.
Cell = str | int | None
Row = tuple[int, bool, list[Cell]]

# Maximum XML size of a shared strings table to hold in memory.
MAX_TEXT_BYTES = 2**23

# Cell types that hold text: shared string, inline string and cached formula result.
_TEXT_TYPES = ("s", "inlineStr", "str")

# The last column in the xlsx format is XFD.
_MAX_COLUMNS = 16_384

# Characters that are invalid in XML are escaped as _xHHHH_.
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")

# Approximate size of each XML block. Blocks end on a row or shared string boundary.
BLOCK_BYTES = 2**18
_START_TAG_PATTERN = rb"""<(?:\w+:)?%b(?=[\s/>])(?:[^>]*?\sr\s*=\s*["'](\d+))?"""
_UP_TO_LAST_END_TAG_PATTERN = rb"(?s).*</(?:\w+:)?%b>"


class Workbook:
    """A streaming xlsx reader that parses archive parts on demand without fully loading them.

    Only a small enough shared strings table is cached in memory, as indicated by ``holds_text``.
    """

    def __init__(self, file: BinaryIO | bytes, max_text_bytes: int = MAX_TEXT_BYTES):
        self._archive = zipfile.ZipFile(
            io.BytesIO(file) if isinstance(file, bytes) else file
        )
        (workbook_part,) = (
            part
            for rel_type, part in self._links("").values()
            if rel_type == "officeDocument"
        )
        rels = self._links(workbook_part)
        self._sheet_parts = {
            sheet.attrib["name"]: rels[rel_id][1]
            for sheet in self._elements(workbook_part, "sheet")
            for attribute, rel_id in sheet.attrib.items()
            if attribute.endswith("}id")
        }
        self._text_parts = [
            part for rel_type, part in rels.values() if rel_type == "sharedStrings"
        ][:1]
        text_bytes = sum(
            self._archive.getinfo(part).file_size for part in self._text_parts
        )
        self.holds_text = text_bytes <= max_text_bytes
        self._text = (
            [text for _, text in self.shared_text()] if self.holds_text else None
        )

    def has_sheet(self, name: str) -> bool:
        return name in self._sheet_parts

    def rows(self, sheet: str, shard: int = 0, num_shards: int = 1) -> Iterator[Row]:
        """Yield each non-empty row's zero-based index, whether column A is text, and its cells."""
        part = self._sheet_parts[sheet]
        for number, element in self._children(
            part, "sheetData", "row", shard, num_shards
        ):
            if row := self._row(number, element):
                yield row

    def shared_text(
        self, shard: int = 0, num_shards: int = 1
    ) -> Iterator[tuple[int, str]]:
        """Yield each shared string with the index that cells use to reference it."""
        for part in self._text_parts:
            for number, item in self._children(part, "sst", "si", shard, num_shards):
                yield number - 1, _join_text_runs(item)

    def _children(
        self, part: str, parent_name: str, name: str, shard: int, num_shards: int
    ) -> Iterator[tuple[int, ElementTree.Element]]:
        """Yield one shard of the ``name`` child elements, numbered from 1 or by ``r`` attribute.

        Parallel readers can split a part by each taking one of ``num_shards`` shards. Parsing is
        much slower than decompression, so each decompresses it all but parses only its own blocks.
        """
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        parent, number, can_skip = None, 0, True
        for index, (block, is_last) in enumerate(self._blocks(part, name)):
            in_shard = index % num_shards == shard
            # Only the parser can tell real tags from tag-like text in comments, CDATA, etc.
            can_skip &= (
                b"<!" not in block and block.find(b"<?", 4 if index == 0 else 0) < 0
            )
            if can_skip and not (in_shard or is_last or index == 0):
                for explicit_number in re.findall(
                    _START_TAG_PATTERN % name.encode(), block
                ):
                    number = int(explicit_number or number + 1)
                continue
            parser.feed(block)
            parser.flush()
            if is_last:
                builder.end("document")
                parser.close()
            if (
                parent is None
                and (parent := document.find(f".//{{*}}{parent_name}")) is None
            ):
                continue
            # A block that ends inside a comment may leave its last element incomplete.
            completed = parent[:] if can_skip or is_last else parent[:-1]
            del parent[: len(completed)]
            for element in completed:
                if element.tag.endswith("}" + name):
                    number = int(element.get("r", number + 1))
                    if in_shard:
                        yield number, element

    def _blocks(self, part: str, name: str) -> Iterator[tuple[bytes, bool]]:
        """Yield ``(block, is_last)`` pairs. All but the last block end with a ``name`` end tag."""
        remainder = b""
        boundary_pattern = re.compile(_UP_TO_LAST_END_TAG_PATTERN % name.encode())
        with self._archive.open(part) as stream:
            while data := stream.read(BLOCK_BYTES):
                if match := boundary_pattern.match(data):
                    yield remainder + match[0], False
                    remainder = data[match.end() :]
                else:
                    remainder += data
        yield remainder, True

    def _row(self, number: int, cells: ElementTree.Element) -> Row | None:
        if not 0 < number < 2**31:
            raise ValueError(f"Row number {number} is out of range")
        values, first_is_text, column = {}, False, -1
        for cell in cells:
            address = cell.get("r")
            column = _column_index(address) if address else column + 1
            if (value := self._value(cell)) not in (None, ""):
                values[column] = value
                first_is_text |= column == 0 and cell.get("t") in _TEXT_TYPES
        if not values:
            return None
        return (
            number - 1,
            first_is_text,
            [values.get(i) for i in range(max(values) + 1)],
        )

    def _value(self, cell: ElementTree.Element) -> Cell:
        cell_type = cell.get("t")
        for child in cell:
            if child.tag.endswith("}is"):
                return _join_text_runs(child)
            if child.tag.endswith("}v") and child.text:
                return (
                    self._shared(int(child.text))
                    if cell_type == "s"
                    else _unescape(child.text)
                )
        return None

    def _shared(self, number: int) -> Cell:
        if not 0 <= number < (len(self._text) if self.holds_text else 2**63):
            raise ValueError(f"There is no shared text {number}")
        return self._text[number] if self.holds_text else number

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the type and target path of each relationship of ``part``, keyed by id."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        return {
            rel.attrib["Id"]: (
                posixpath.basename(rel.attrib["Type"]),
                posixpath.normpath(posixpath.join("/", folder, rel.attrib["Target"]))[
                    1:
                ],
            )
            for rel in self._elements(rels_path, "Relationship")
        }

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        tag_suffix = "}" + name
        with self._archive.open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag.endswith(tag_suffix):
                    yield element
                    element.clear()


def _join_text_runs(item: ElementTree.Element) -> str:
    """Concatenate a string item's text runs, excluding phonetic guides."""
    namespace = item.tag[: item.tag.index("}") + 1]
    runs = item.findall(f"{namespace}t") + item.findall(f"{namespace}r/{namespace}t")
    return _unescape("".join(run.text or "" for run in runs))


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)


def _column_index(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"Cell address {address!r} is out of range")
    return number - 1
