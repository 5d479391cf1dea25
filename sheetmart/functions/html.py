"""Anchors of an HTML page, read the lenient way a browser reads them.

Only the standard library's tolerant tokenizer is used.  Tag names are
case-insensitive; character references in text and attribute values are
decoded.  An ``<a>`` that opens while another is open closes the first (as
browsers do, anchors never nest), and a slash at its end does not close it.
Unknown declarations are comments.  An anchor's text is its text pieces,
including those inside nested elements, each trimmed of white space at both
ends, empty ones dropped, joined with no separator.
"""

from __future__ import annotations

from html.parser import HTMLParser


class _AnchorReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.anchors: list[tuple[str, str]] = []
        self._href: str | None = None
        self._pieces: list[str] = []
        self._text = ""
        self._open = False

    def _end_piece(self) -> None:
        piece, self._text = self._text.strip(), ""
        if piece:
            self._pieces.append(piece)

    def _close(self) -> None:
        self._end_piece()
        if self._open:
            if self._href is not None:
                self.anchors.append(("".join(self._pieces), self._href))
            self._open = False
            self._href = None
            self._pieces = []

    def handle_starttag(self, tag, attrs):
        self._end_piece()
        if tag != "a":
            return
        self._close()
        self._open = True
        for name, value in attrs:
            if name == "href":
                self._href = value if value is not None else ""
                break

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        self._end_piece()
        if tag == "a":
            self._close()

    def handle_data(self, data):
        # A bare "<" arrives as data of its own and belongs to the text around it.
        if self._open:
            self._text += data

    def handle_comment(self, data):
        self._end_piece()

    def parse_marked_section(self, i, report=1):
        return self.parse_bogus_comment(i)

    def close(self) -> None:
        super().close()
        self._close()


def anchors(html: str) -> list[tuple[str, str]]:
    """(text, href) of every ``<a>`` with an href, in document order."""
    reader = _AnchorReader()
    reader.feed(html)
    reader.close()
    return reader.anchors
