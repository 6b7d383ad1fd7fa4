"""Plain-Python restatements of the text rules, used as brute-force checks."""

from __future__ import annotations

import gzip
import re

BREAK = re.compile(r"\r\n|\r|\n")


def py_tokens(text):
    """Java's String.split(" ") on one record."""
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def readable(path: str) -> bool:
    name = path.rsplit("/", 1)[-1]
    return not (name.startswith("_") or name.startswith("."))


def file_text(path: str, content: bytes) -> str:
    data = gzip.decompress(content) if path.endswith(".gz") else content
    text = data.decode("utf-8", "replace")
    return text[1:] if text.startswith("\ufeff") else text


def py_lines(path: str, content: bytes) -> list[str]:
    text = file_text(path, content)
    if text == "":
        return []
    parts = BREAK.split(text)
    if BREAK.search(text[-2:]) and (text.endswith("\n") or text.endswith("\r")):
        parts = parts[:-1]
    return parts


def bad_chars(data: bytes) -> int:
    """U+FFFD characters that decoding adds (not counting valid ones in the bytes)."""
    return data.replace("\ufffd".encode(), b"\x00").decode("utf-8", "replace").count("\ufffd")
