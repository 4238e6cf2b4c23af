"""Extract text fragments and their page coordinates from a PDF.

Supports typical report generator output: unrotated text in unencrypted, uncompressed or deflated streams.
Any other page content that could contain text is reported but not parsed.
"""

import math
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

_OBJECT = re.compile(
    rb"(\d+)\s+\d+\s+obj\b(.*?)(?:stream\r?\n(.*?)endstream\s*)?endobj", re.S
)
_TOKEN = re.compile(
    rb"%[^\r\n]*|(?P<link>\d+)\s+\d+\s+R\b|(?P<number>[-+]?(?:\d+\.?\d*|\.\d+))"
    rb"|\((?P<text>(?:\\.|[^\\()]|\((?:\\.|[^\\()])*\))*)\)|<(?P<hex>[0-9A-Fa-f\s]*)>"
    rb"|(?P<word><<|>>|[\[\]]|/?[^\s()<>\[\]/%]+)",
    re.S,
)
_ESCAPES = bytes.maketrans(b"nrtbf", b"\n\r\t\b\f")


def _unescape(escape: re.Match) -> bytes:
    octal, letter = escape.groups(b"")
    return bytes([int(octal, 8) % 256]) if octal else letter.translate(_ESCAPES)


_OPERAND_PARSERS = {
    "link": int,
    "number": float,
    "text": lambda raw: re.sub(rb"\\(?:([0-7]{1,3})|\r?\n|(.))", _unescape, raw),
    "hex": lambda raw: bytes.fromhex(raw.decode()),
    "word": lambda raw: raw.decode("latin-1"),
}


def _parse(source: bytes) -> list:
    """Parse PDF syntax into a list of floats, bytes, strings, lists, dicts and ints (indirect references)."""
    stack = [[]]
    for token in filter(lambda token: token.lastgroup, _TOKEN.finditer(source)):
        value = _OPERAND_PARSERS[token.lastgroup](token[token.lastgroup])
        if value in ("[", "<<"):
            stack.append([])
        elif value in ("]", ">>"):
            items = stack.pop()
            stack[-1].append(
                items if value == "]" else dict(zip(items[::2], items[1::2]))
            )
        else:
            stack[-1].append(value)
    return stack[0]


def _parse_operations(source: bytes) -> Iterator[tuple[str, list]]:
    operands = []
    for value in _parse(source):
        if isinstance(value, str) and not value.startswith("/"):
            yield value, operands
            operands = []
        else:
            operands.append(value)


class _Font(NamedTuple):
    code_bytes: int
    characters: dict[int, str]
    widths: dict[int, float]
    default_width: float

    def read(self, encoded: bytes) -> tuple[str, float]:
        """Decode a PDF string and return its text and its width in units of the font size."""
        step = self.code_bytes
        codes = [
            int.from_bytes(encoded[i : i + step]) for i in range(0, len(encoded), step)
        ]
        width = sum(self.widths.get(code, self.default_width) for code in codes) / 1000
        return "".join(self.characters.get(code, "\ufffd") for code in codes), width


class _Document:
    def __init__(self, data: bytes):
        self.objects = {
            int(n): (body, stream) for n, body, stream in _OBJECT.findall(data)
        }
        self.root = int(re.findall(rb"/Root\s+(\d+)", data)[-1])
        for stream_id in [
            n for n, (body, _) in self.objects.items() if b"/ObjStm" in body
        ]:
            content, first_offset = self.stream(stream_id), int(
                self.get(stream_id, "/First")
            )
            index = [int(token) for token in content[:first_offset].split()]
            starts = [first_offset + offset for offset in index[1::2]]
            for object_id, start, end in zip(index[::2], starts, [*starts[1:], None]):
                self.objects.setdefault(object_id, (content[start:end], b""))

    def get(self, value, *keys):
        """Look up nested dictionary keys, resolving indirect references. Return None if a key is missing."""
        value = _parse(self.objects[value][0])[0] if isinstance(value, int) else value
        return self.get(value.get(keys[0]), *keys[1:]) if keys and value else value

    def stream(self, link: int) -> bytes:
        data = self.objects[link][1]
        return zlib.decompress(data) if self.get(link, "/Filter") else data

    def pages(self, node, fonts=None) -> Iterator[tuple[bytes, dict[str, _Font]]]:
        node = self.get(node)
        if node_fonts := self.get(node, "/Resources", "/Font"):
            fonts = {
                name: self.font(self.get(font)) for name, font in node_fonts.items()
            }
        for child in self.get(node, "/Kids") or ():
            yield from self.pages(child, fonts)
        if "/Kids" not in node:
            contents = self.get(node, "/Contents") or []
            stream_refs = (
                contents if isinstance(contents, list) else [node["/Contents"]]
            )
            yield b"\n".join(map(self.stream, stream_refs)), fonts

    def font(self, font: dict) -> _Font:
        characters = dict(enumerate(bytes(range(256)).decode("cp1252", "replace")))
        for op, operands in (
            _parse_operations(self.stream(font["/ToUnicode"]))
            if "/ToUnicode" in font
            else ()
        ):
            entry_size = {"endbfchar": 2, "endbfrange": 3}.get(op)
            for entry in zip(*[iter(operands)] * entry_size) if entry_size else ():
                first = int.from_bytes(entry[0])
                last = int.from_bytes(entry[-2])
                target = entry[-1]
                for n in range(last - first + 1):
                    text = (target[n] if isinstance(target, list) else target).decode(
                        "utf-16-be"
                    )
                    shift = 0 if isinstance(target, list) else n
                    characters[first + n] = text and text[:-1] + chr(
                        ord(text[-1]) + shift
                    )
        if "/DescendantFonts" not in font:
            widths = enumerate(
                self.get(font, "/Widths") or (), int(font.get("/FirstChar", 0))
            )
            default_width = 600 if "Courier" in font.get("/BaseFont", "") else 500
            return _Font(1, characters, dict(widths), default_width)
        cid_font = self.get(self.get(font, "/DescendantFonts")[0])
        widths = {}
        width_items = iter(self.get(cid_font, "/W") or ())
        for first, second in zip(width_items, width_items):
            range_widths = (
                second
                if isinstance(second, list)
                else [next(width_items)] * int(second - first + 1)
            )
            widths.update(enumerate(range_widths, int(first)))
        return _Font(2, characters, widths, cid_font.get("/DW", 1000))


def _translate_and_scale(
    base: tuple, x: float, y: float, x_scale: float = 1, y_scale: float = 1
) -> tuple:
    """Translate and scale a transform, represented as ``(x, y, x_scale, y_scale)``."""
    return (
        base[0] + x * base[2],
        base[1] + y * base[3],
        x_scale * base[2],
        y_scale * base[3],
    )


def _apply_matrix(base: tuple, matrix: list[float]) -> tuple:
    """Apply a PDF matrix to a transform. Rotation sets the x scale to NaN, which nested transforms inherit."""
    return _translate_and_scale(
        base, matrix[4], matrix[5], math.nan if matrix[1] else matrix[0], matrix[3]
    )


def _extract_page_text(
    content: bytes, fonts: dict[str, _Font]
) -> Iterator[tuple | str]:
    transform_stack = [(0.0, 0.0, 1.0, 1.0)]
    line_transform = transform_stack[0]
    font = None
    font_size = 0.0
    leading = 0.0
    advance = 0.0
    for op, args in _parse_operations(content):
        if op == "q":
            transform_stack.append(transform_stack[-1])
        elif op == "Q":
            transform_stack.pop()
        elif op == "cm":
            transform_stack[-1] = _apply_matrix(transform_stack[-1], args)
        elif op in ("Do", "BI"):
            yield "a form or image"
        elif op == "Tf":
            font, font_size = fonts[args[0]], args[1]
        elif op in ("TL", "TD"):
            leading = args[0] if op == "TL" else -args[1]

        if op in ("BT", "Tm"):
            line_transform = (
                _apply_matrix(transform_stack[-1], args)
                if args
                else transform_stack[-1]
            )
            advance = 0.0
        elif op in ("Td", "TD", "T*", "'", '"'):
            line_transform = _translate_and_scale(
                line_transform, *(args if op in ("Td", "TD") else (0, -leading))
            )
            advance = 0.0

        for item in (
            args[0] if op == "TJ" else args[-1:] if op in ("Tj", "'", '"') else ()
        ):
            text, width = (
                font.read(item) if isinstance(item, bytes) else ("", -item / 1000)
            )
            left = advance
            advance = advance + width * font_size
            x, y, x_scale, y_scale = line_transform
            if text and not x_scale > 0:
                yield "rotated text"
            elif text:
                yield x + left * x_scale, x + advance * x_scale, y, abs(
                    font_size * y_scale
                ), text


def extract_pdf_fragments(data: bytes) -> Iterator[tuple | str]:
    """Yield the zero-based page number, left edge, right edge, baseline, font size and text of each fragment.

    A page without text yields one tuple with None in every field but the page number. Each type of
    unsupported content on a page yields a warning string.
    """
    if b"%%EOF" not in data[-1024:]:
        raise ValueError("the file is cut off")
    document = _Document(data)
    for page_no, page in enumerate(
        document.pages(document.get(document.root, "/Pages"))
    ):
        page_items = list(_extract_page_text(*page))
        for fragment in [item for item in page_items if isinstance(item, tuple)] or [
            (None,) * 5
        ]:
            yield page_no, *fragment
        for unsupported in dict.fromkeys(
            item for item in page_items if isinstance(item, str)
        ):
            yield f"unread content: {unsupported} on page {page_no + 1}"
