list_transform(
    [list_reduce(
        [
            ['iban', '\b([A-Z]{2}\d{2})[A-Z0-9]{7,26}([A-Z0-9]{4})\b', '\1****\2'],
            ['ssn', '\b\d{3}-\d{2}-\d{4}\b', '***-**-****'],
            ['email', '\b([\w.%+-])[\w.%+-]*(@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,})\b', '\1***\2'],
            [
                'phone',
                replace(
                    '\+(\d)(?:(\d)\d?~?\d|~?(\d))~?\d{3,4}~?\d{1,2}(\d\d)\b',
                    '~', '[\t-\r\p{Z}\x{FEFF}.-]'
                ),
                '+\1\2\3***\4'
            ]
        ],
        lambda done, mask: [regexp_replace(done[1], mask[2], mask[3], 'g')] || done[2:]
            || [mask[1] FOR hit IN coalesce(regexp_extract_all(done[1], mask[2]), [])],
        list_transform(
            [mask_cards($text)], lambda cards: [cards.text] || coalesce(cards.found, [])
        )[1]
    )],
    lambda done: {
        'text': done[1],
        'found': done[2:],
        'masks': len(done) - 1,
        'types': coalesce(array_to_string(list_sort(list_distinct(done[2:])), ','), '')
    }
)[1]
