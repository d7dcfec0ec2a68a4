"""A linear-time HTML tokenizer that never raises on malformed input.

The standard library's parser raises on some malformed declarations and character references, and rescans the
rest of the page at every unclosed tag. In a web crawl, a single such page would fail or stall the job.
"""

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<(?: !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | (?P<slash>/?) (?P<name>[A-Za-z][^\s/>]*+)
             (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+" | '[^']*+' )? )*+ ) >?
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_SELF_CLOSING = re.compile(r"""[\s"']?/""")
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE)
    for name in ("script", "style")
}
# Truncate to eight digits: that already exceeds the maximum code point, and int() raises on thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class StartTag(NamedTuple):
    """A start tag. Tag and attribute names are lowercased."""

    name: str
    attributes: dict[str, str]


class EndTag(NamedTuple):
    """An end tag. Also emitted after a self-closing start tag."""

    name: str


def tokens(html: str) -> Iterator[StartTag | EndTag | str]:
    """Yield tags and unescaped text in document order, skipping comments, declarations and script/style content.

    As in a browser, an unterminated tag or comment consumes the rest of the page.
    """
    pos = 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            yield _unescape_html(html[pos : markup.start()])
        pos = markup.end()
        name = (markup["name"] or "").lower()
        if markup["slash"]:
            yield EndTag(name)
        elif name:
            raw_attributes = _ATTRIBUTE.findall(markup["attributes"])
            yield StartTag(
                name,
                {
                    key.lower(): "".join(value)
                    for key, *value in reversed(raw_attributes)
                },
            )
            if _SELF_CLOSING.fullmatch(markup["attributes"][-2:]):
                yield EndTag(name)
            elif name in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
    yield _unescape_html(html[pos:])


def _unescape_html(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text
