"""Encoding and decoding of multipart forms (RFC 7578) containing text fields and one file."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

# Percent-encode quotes and line breaks in names, as browsers do, plus any percent sign that would read as an escape.
_UNSAFE_CHARS_PATTERN = re.compile(r'["\r\n]|%(?=22|25|0D|0A)')
_ESCAPE_PATTERN = re.compile(r"%(22|25|0D|0A)")


def _quote_field_name(name: str) -> str:
    return (
        '"'
        + _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        + '"'
    )


def encode(
    fields: Mapping[str, str], file_field: str, file_name: str, content: bytes
) -> tuple[str, bytes]:
    """Encode a multipart form and return its content type and body."""
    boundary = uuid.uuid4().hex
    file_header = f"{_quote_field_name(file_field)}; filename={_quote_field_name(file_name)}\r\nContent-Type: application/octet-stream"
    parts = [
        *[(_quote_field_name(name), value.encode()) for name, value in fields.items()],
        (file_header, content),
    ]
    body = b"".join(
        f"--{boundary}\r\nContent-Disposition: form-data; name={header}\r\n\r\n".encode()
        + data
        + b"\r\n"
        for header, data in parts
    )
    return (
        f"multipart/form-data; boundary={boundary}",
        body + f"--{boundary}--\r\n".encode(),
    )


def decode(
    content_type: str, body: bytes
) -> tuple[dict[str, str], dict[str, tuple[str, bytes]]]:
    """Decode a multipart form into its text fields and its (name, content) file pairs, both keyed by field name."""
    fields, files = {}, {}
    boundary = content_type.partition("boundary=")[2]
    for part in (b"\r\n" + body).split(f"\r\n--{boundary}".encode())[1:-1]:
        header, _, data = part.partition(b"\r\n\r\n")
        escaped_names = re.findall(r'"([^"]*)"', header.decode())
        field, *file_name = (
            _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), name)
            for name in escaped_names
        )
        if file_name:
            files[field] = file_name[0], data
        else:
            fields[field] = data.decode()
    return fields, files
