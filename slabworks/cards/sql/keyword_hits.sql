-- Every keyword that each distinct name holds, with its label and its place in its list.
WITH lists(kind, rules) AS (
    VALUES
        ('stone_type', [
            'Marble=Мрамор', 'Granite=Гранит', 'Onyx=Оникс', 'Quartzite=Кварцит',
            'Sodalite=Содалит', 'Macaubas=Макаубас'
        ]),
        ('color', [
            'White=Белый', 'Blue=Синий', 'Grey=Серый', 'Beige=Бежевый', 'Green=Зеленый',
            'Multicolor=Многоцветный', 'Gold=Золотой', 'Brown=Коричневый', 'Silver=Серебряный',
            'Purple=Фиолетовый', 'Black=Черный', 'Semi White=Полубелый', 'Bordeaux=Бордовый',
            'Red=Красный', 'Lilac=Лиловый', 'Pink=Розовый'
        ])
),
keywords AS (
    SELECT
        kind,
        generate_subscripts(rules, 1) AS priority,
        split_part(unnest(rules), '=', 1) AS keyword,
        split_part(unnest(rules), '=', 2) AS label
    FROM lists
)
SELECT *
FROM (SELECT name FROM raw_cards UNION SELECT name FROM catalog_main)
JOIN keywords ON contains(name, keyword)
