"""Reference PNG encoder and decoder, implemented byte by byte from the specification."""

import struct
import zlib

import numpy as np

_COLOR_TYPES = {1: 0, 2: 4, 3: 2, 4: 6}


def _png_filter_predictor(
    filter_type: int, left: int, above: int, upper_left: int
) -> int:
    if filter_type < 4:
        return (0, left, above, (left + above) // 2)[filter_type]
    return min(
        (left, above, upper_left),
        key=lambda value: abs(left + above - upper_left - value),
    )


def chunk(chunk_type: bytes, body: bytes) -> bytes:
    return (
        struct.pack(">I", len(body))
        + chunk_type
        + body
        + struct.pack(">I", zlib.crc32(chunk_type + body))
    )


def encode_png(pixels, filters=(0,), palette=None, alpha=None, depth=8) -> bytes:
    """Encode a height × width × channels array as a PNG, cycling ``filters`` per scanline."""
    pixels = np.asarray(pixels, f">u{depth // 8}")
    height, width, channels = pixels.shape
    pixel_size = channels * depth // 8
    raw = bytearray()
    prev_line = bytes(pixel_size * (width + 1))
    for y in range(height):
        line = bytes(pixel_size) + pixels[y].tobytes()
        filter_type = filters[y % len(filters)]
        raw.append(filter_type)
        for x in range(pixel_size, len(line)):
            raw.append(
                (
                    line[x]
                    - _png_filter_predictor(
                        filter_type,
                        line[x - pixel_size],
                        prev_line[x],
                        prev_line[x - pixel_size],
                    )
                )
                % 256
            )
        prev_line = line
    color_type = 3 if palette is not None else _COLOR_TYPES[channels]
    compressed = zlib.compress(bytes(raw))
    return b"".join(
        [
            b"\x89PNG\r\n\x1a\n",
            chunk(
                b"IHDR",
                struct.pack(">IIBBBBB", width, height, depth, color_type, 0, 0, 0),
            ),
            (
                b""
                if palette is None
                else chunk(b"PLTE", np.asarray(palette, np.uint8).tobytes())
            ),
            b"" if alpha is None else chunk(b"tRNS", bytes(alpha)),
            chunk(b"IDAT", compressed[:10]),
            chunk(b"IDAT", compressed[10:]),
            chunk(b"IEND", b""),
        ]
    )


def make_solid_png(*color: int, size=(4, 6)) -> bytes:
    return encode_png(np.full((*size, len(color)), color))


def make_photo_fetches(**content_by_url: bytes) -> list[dict]:
    """Build one successful fetch record for each URL."""
    return [
        {"fetch_id": n, "image_url": url, "status": 200, "image_bytes": content}
        for n, (url, content) in enumerate(content_by_url.items())
    ]


def decode_png(data: bytes) -> list[list[tuple]] | None:
    """Decode an 8-bit PNG into rows of RGBA tuples; return ``None`` if it is not a complete PNG."""
    if not (data.startswith(b"\x89PNG") and data.endswith(chunk(b"IEND", b""))):
        return None
    chunks, offset = {}, 8
    while offset < len(data):
        length, chunk_type = struct.unpack_from(">I4s", data, offset)
        chunks[chunk_type] = (
            chunks.get(chunk_type, b"") + data[offset + 8 : offset + 8 + length]
        )
        offset += length + 12
    width, height, _, color_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    raw = zlib.decompress(chunks[b"IDAT"])
    stride = len(raw) // height
    pixel_size = (stride - 1) // width

    def to_rgba(pixel):
        if color_type == 3:
            return (*chunks[b"PLTE"][3 * pixel[0] : 3 * pixel[0] + 3], 255)
        color = pixel[:3] if pixel_size >= 3 else pixel[:1] * 3
        return (*color, pixel[-1] if pixel_size in (2, 4) else 255)

    lines, prev_line = [], [0] * (stride + pixel_size)
    for y in range(height):
        filter_type, line = raw[y * stride], [0] * pixel_size + list(
            raw[y * stride + 1 : (y + 1) * stride]
        )
        for x in range(pixel_size, len(line)):
            line[x] = (
                line[x]
                + _png_filter_predictor(
                    filter_type,
                    line[x - pixel_size],
                    prev_line[x],
                    prev_line[x - pixel_size],
                )
            ) % 256
        lines.append(
            [
                to_rgba(line[x : x + pixel_size])
                for x in range(pixel_size, len(line), pixel_size)
            ]
        )
        prev_line = line
    return lines


def convert_image(spark, png: bytes, format_name: str) -> bytes:
    """Convert a PNG to another image format using the JVM's ImageIO."""
    java = spark._jvm.java
    image_io = spark._jvm.javax.imageio.ImageIO
    output = java.io.ByteArrayOutputStream()
    assert image_io.write(
        image_io.read(java.io.ByteArrayInputStream(png)), format_name, output
    )
    return bytes(output.toByteArray())
