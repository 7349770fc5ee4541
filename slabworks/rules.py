"""Default labelling rules for the catalog. Every job accepts overrides as arguments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

Keywords = Mapping[str, str]
Palette = Mapping[str, Sequence[Sequence[int]]]

# Product name keywords mapped to Russian labels, in priority order.
STONE_TYPES: Keywords = {
    "Marble": "Мрамор",
    "Granite": "Гранит",
    "Onyx": "Оникс",
    "Quartzite": "Кварцит",
    "Sodalite": "Содалит",
    "Macaubas": "Макаубас",
}
COLORS: Keywords = {
    "White": "Белый",
    "Blue": "Синий",
    "Grey": "Серый",
    "Beige": "Бежевый",
    "Green": "Зеленый",
    "Multicolor": "Многоцветный",
    "Gold": "Золотой",
    "Brown": "Коричневый",
    "Silver": "Серебряный",
    "Purple": "Фиолетовый",
    "Black": "Черный",
    "Semi White": "Полубелый",
    "Bordeaux": "Бордовый",
    "Red": "Красный",
    "Lilac": "Лиловый",
    "Pink": "Розовый",
}

# Color labels mapped to reference RGB values. Ties are broken by order.
PALETTE: Palette = {
    "Белый": [(240, 240, 240), (255, 255, 255)],
    "Синий": [(0, 0, 255), (70, 130, 180)],
    "Серый": [(128, 128, 128), (169, 169, 169)],
    "Бежевый": [(245, 245, 220), (222, 184, 135)],
    "Зеленый": [(0, 128, 0), (34, 139, 34)],
    "Многоцветный": [(255, 0, 255)],
    "Золотой": [(255, 215, 0), (255, 223, 0)],
    "Коричневый": [(139, 69, 19), (160, 82, 45)],
    "Серебряный": [(192, 192, 192)],
    "Фиолетовый": [(128, 0, 128), (75, 0, 130)],
    "Черный": [(0, 0, 0)],
    "Полубелый": [(245, 245, 245)],
    "Бордовый": [(128, 0, 0)],
    "Красный": [(255, 0, 0)],
    "Лиловый": [(221, 160, 221)],
    "Розовый": [(255, 182, 193)],
}


@dataclass(frozen=True)
class Rules:
    """Keyword mappings and color palette used to label cards.

    If ``smooth_photos`` is set, photos are downscaled with smoothing instead of being sampled
    before their colors are counted.
    """

    stone_types: Keywords = field(default_factory=lambda: STONE_TYPES)
    colors: Keywords = field(default_factory=lambda: COLORS)
    palette: Palette = field(default_factory=lambda: PALETTE)
    smooth_photos: bool = False


DEFAULT_RULES = Rules()
