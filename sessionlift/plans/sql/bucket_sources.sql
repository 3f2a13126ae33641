SELECT is_test, row_id, source, CASE
    WHEN contains(text, 'google') THEN 'google'
    WHEN contains(text, 'youtube') THEN 'youtube'
    WHEN contains(text, '(not set)') OR contains(text, 'nan') THEN text
    ELSE coalesce([word FOR word IN [
        'yahoo', 'facebook', 'reddit', 'bing', 'quora', 'outlook', 'linkedin', 'pinterest', 'ask', 'siliconvalley',
        'lunametrics', 'amazon', 'mysearch', 'qiita', 'messenger', 'twitter', 't.co', 'vk.com', 'search', 'edu',
        'mail', 'ad', 'golang', 'direct', 'dealspotr', 'sashihara', 'phandroid', 'baidu', 'mdn', 'duckduckgo',
        'seroundtable', 'metrics', 'sogou', 'businessinsider', 'github', 'gophergala', 'yandex', 'msn', 'dfa',
        'feedly', 'arstechnica', 'squishable', 'flipboard', 't-online.de', 'sm.cn', 'wow', 'partners'
    ] IF contains(text, word)][1], 'others')
END AS bucket
FROM (SELECT *, coalesce(lower(source), 'nan') AS text FROM flat_sessions)
