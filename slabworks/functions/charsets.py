"""Charset detection and decoding for page response bodies."""

import codecs
import re
from contextlib import suppress

FALLBACK_CHARSET = "windows-1252"

_BOM_CHARSETS = {
    "\N{BYTE ORDER MARK}".encode(name): name
    for name in ("utf-8", "utf-16le", "utf-16be")
}
_META_CHARSET_PATTERN = re.compile(
    rb"""<meta\s[^<>]*?charset\s*=\s*["']?\s*([\w.:-]+)""", re.IGNORECASE
)
_CHARSET_PROBE = b"<meta charset=+a-\\u0041.xn--a>"


def decode_page(
    body: bytes, header_charset: str | None = None, fallback: str = FALLBACK_CHARSET
) -> tuple[str, str, str]:
    """Decode a page body and return ``(text, charset, charset_source)``.

    Sources are tried in order: ``bom``, ``header``, ``meta``, ``default``. The default is UTF-8 if
    the bytes are valid UTF-8, otherwise ``fallback``. Unknown charset names are skipped, and
    undecodable bytes are replaced with U+FFFD.
    """
    for bom, charset in _BOM_CHARSETS.items():
        if body.startswith(bom):
            return body[len(bom) :].decode(charset, "replace"), charset, "bom"
    with suppress(LookupError, ValueError):
        if header_charset:
            return (
                body.decode(header_charset, "replace"),
                _normalize_charset_name(header_charset),
                "header",
            )
    with suppress(LookupError, ValueError):
        meta_charset = (
            meta_match[1].decode()
            if (meta_match := _META_CHARSET_PATTERN.search(body))
            else None
        )
        # The meta tag was matched as ASCII, so only trust it if its charset is ASCII-compatible.
        if meta_charset and _CHARSET_PROBE.decode(
            meta_charset
        ) == _CHARSET_PROBE.decode("ascii"):
            return (
                body.decode(meta_charset, "replace"),
                _normalize_charset_name(meta_charset),
                "meta",
            )
    try:
        return body.decode(), "utf-8", "default"
    except UnicodeDecodeError:
        return (
            body.decode(fallback, "replace"),
            _normalize_charset_name(fallback),
            "default",
        )


def _normalize_charset_name(charset: str) -> str:
    name = codecs.lookup(charset).name.replace("cp125", "windows-125")
    return name.replace("iso8859", "iso-8859").replace("utf-16-", "utf-16")
