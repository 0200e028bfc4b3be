"""Minimal PNG rendering for charts: lines, dots and text on a white canvas."""

import math
import struct
import zlib
from collections.abc import Sequence

import numpy as np

from quartermill.functions.shipping import register_module_by_value

register_module_by_value(__name__)

# A 3x5 bitmap font. Each digit encodes one glyph row, with one bit per pixel.
_GLYPHS = dict(
    zip(
        "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ.-+: ?",
        """75557 26227 71747 71717 55711 74717 74757 71111 75757 75717
           25755 65656 34443 65556 74647 74644 34553 55755 72227 11152 55655 44447 57755
           65555 25552 65644 25563 65655 34216 72222 55557 55552 55775 55255 55222 71247
           00002 00700 02720 02020 00000 61202""".split(),
        strict=True,
    )
)
# Glyphs scaled 2x and stored in column-major order, so that concatenating their bytes places them side by side.
_BITMAPS = {
    character: (
        np.kron(
            [[int(row) >> bit & 1 for row in rows] for bit in (2, 1, 0, 3)],
            np.ones((2, 2)),
        )
        > 0
    ).tobytes()
    for character, rows in _GLYPHS.items()
}

CHARACTER_WIDTH = 8
_CHARACTER_HEIGHT = 10
_TEXT_COLOUR = "#222222"


class Sheet:
    """An indexed-colour canvas that takes colours as ``#rrggbb``. Drawing is clipped to its bounds."""

    def __init__(self, width: int, height: int, colours: Sequence[str] = ()):
        """Initialise the palette with the background colour, text colour and ``colours``. Others are added on use."""
        # Each PNG scanline starts with a filter-type byte. Reserving it lets the buffer be compressed without a copy.
        self._rows = np.zeros((height, width + 1), np.uint8)
        self._pixels = self._rows[:, 1:]
        self._palette = {
            colour: index
            for index, colour in enumerate(
                dict.fromkeys(("#ffffff", _TEXT_COLOUR, *colours))
            )
        }

    def reset_to(self, background: "Sheet") -> None:
        """Overwrite the pixels and palette with those of another canvas of the same size."""
        self._rows[:] = background._rows
        self._palette = dict(background._palette)

    def dots(
        self, xs: Sequence[float], ys: Sequence[float], colour: str, size: int
    ) -> None:
        (height, width), palette_index = self._pixels.shape, self._ink(colour)
        if not len(xs):
            return
        xs = np.rint(xs).astype(int)
        ys = np.rint(ys).astype(int)
        x_offsets = np.arange(size)[:, None] - size // 2
        y_offsets = x_offsets[:, None]
        flat_indices = (ys * (width + 1) + xs) + (
            y_offsets * (width + 1) + x_offsets + 1
        )
        if min(xs.min(), ys.min(), width - xs.max(), height - ys.max()) < size:
            xs, ys = xs + x_offsets, ys + y_offsets
            flat_indices = flat_indices[
                (xs >= 0) & (xs < width) & (ys >= 0) & (ys < height)
            ]
        self._rows.ravel()[flat_indices] = palette_index

    def line(
        self,
        xs: Sequence[float],
        ys: Sequence[float],
        colour: str,
        size: int,
        dashes: Sequence[int] = (),
    ) -> None:
        """Draw a polyline through the points. ``dashes`` holds the dash length and the gap length."""
        xs, ys, arc_lengths = (
            np.asarray(xs, float),
            np.asarray(ys, float),
            np.zeros(len(xs)),
        )
        np.hypot(xs[1:] - xs[:-1], ys[1:] - ys[:-1]).cumsum(out=arc_lengths[1:])
        steps = np.arange(math.ceil(arc_lengths[-1]))
        steps = np.concatenate(
            [steps[steps % sum(dashes) < dashes[0]] if dashes else steps, arc_lengths]
        )
        self.dots(
            np.interp(steps, arc_lengths, xs),
            np.interp(steps, arc_lengths, ys),
            colour,
            size,
        )

    def rule(self, left: int, right: int, top: int, colour: str) -> None:
        """Draw a one-pixel horizontal line from ``left`` to ``right``, inclusive."""
        self._area(left, top, right - left + 1, 1)[:] = self._ink(colour)

    def caption(self, left: int, top: int, text: str) -> None:
        columns = b"".join(
            [_BITMAPS.get(character, _BITMAPS["?"]) for character in text.upper()]
        )
        bitmap = np.frombuffer(columns, bool).reshape(-1, _CHARACTER_HEIGHT).T
        region = self._area(left, top, bitmap.shape[1], _CHARACTER_HEIGHT)
        clipped_bitmap = bitmap[max(-top, 0) :, max(-left, 0) :][
            : region.shape[0], : region.shape[1]
        ]
        region[clipped_bitmap] = self._ink(_TEXT_COLOUR)

    def as_png(self) -> bytes:
        chunks = {
            b"IHDR": struct.pack(">2I5B", *self._pixels.shape[::-1], 8, 3, 0, 0, 0),
            b"PLTE": bytes.fromhex("".join(self._palette).replace("#", "")),
            b"IDAT": zlib.compress(self._rows, 3),
            b"IEND": b"",
        }
        encoded_chunks = (
            struct.pack(
                f">I4s{len(data)}sI",
                len(data),
                chunk_type,
                data,
                zlib.crc32(chunk_type + data),
            )
            for chunk_type, data in chunks.items()
        )
        return b"\x89PNG\r\n\x1a\n" + b"".join(encoded_chunks)

    def _ink(self, colour: str) -> int:
        return self._palette.setdefault(colour, len(self._palette))

    def _area(self, left: int, top: int, width: int, height: int) -> np.ndarray:
        """Return a view of a rectangle's pixels, clipped to the canvas."""
        return self._pixels[
            max(top, 0) : max(top + height, 0), max(left, 0) : max(left + width, 0)
        ]
