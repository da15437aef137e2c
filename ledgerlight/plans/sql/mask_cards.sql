list_transform(
    ['\b\d{4}(?:[\t-\r\p{Z}\x{FEFF}-]?\d{4}){3}\b'],
    lambda shape: list_transform(
        [list_transform(
            regexp_extract_all($text, shape),
            lambda hit: CASE
                WHEN list_sum(list_transform(
                    regexp_extract_all(hit, '\d'),
                    lambda digit, place: CASE WHEN place % 2 = 0 THEN digit::INT
                        ELSE [0, 2, 4, 6, 8, 1, 3, 5, 7, 9][digit::INT + 1] END
                )) % 10 <> 0 THEN hit
                WHEN contains(hit, '-') THEN '****-****-****-' || right(hit, 4)
                WHEN contains(hit, ' ') THEN '**** **** **** ' || right(hit, 4)
                ELSE '************' || right(hit, 4) END
        )],
        lambda hits: {
            'text': list_aggregate(
                list_transform(
                    string_split_regex($text, shape),
                    lambda gap, place: gap || coalesce(hits[place], '')
                ),
                'string_agg', ''
            ),
            'found': ['credit_card' FOR hit IN hits IF hit[1] = '*']
        }
    )[1]
)[1]
