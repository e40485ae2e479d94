-- The trimmed text t in lower case, with a leading month name (January to December) as its number.
list_reduce(
    list_transform(
        [
            'январь|января', 'февраль|февраля', 'марта|март', 'апрель|апреля', 'май|мая', 'июнь|июня',
            'июль|июля', 'августа|август', 'сентябрь|сентября', 'октябрь|октября', 'ноябрь|ноября',
            'декабрь|декабря'
        ],
        lambda names, number: regexp_replace(lower(t), '^(' || names || ')', printf('%02d', number))
    ),
    lambda one, other: least(one, other)
)
