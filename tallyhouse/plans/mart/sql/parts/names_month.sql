-- Whether the trimmed text t begins like a Russian month.
regexp_matches(lower(t), '^(январ|феврал|март|апрел|май|мая|июн|июл|август|сентябр|октябр|ноябр|декабр)')
