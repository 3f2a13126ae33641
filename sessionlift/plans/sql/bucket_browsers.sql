SELECT is_test, row_id, browser, CASE
    WHEN text IN ('chrome', 'safari', 'firefox', 'internet explorer', 'edge', 'opera', 'coc coc', 'maxthon', 'iron')
        THEN text
    WHEN list_bool_or([contains(text, mark) FOR mark IN [
        'android', 'samsung', 'mini', 'iphone', 'in-app', 'playstation', 'mozilla', 'chrome', 'blackberry', 'nokia',
        'browser', 'amazon', 'lunascape', 'netscape', 'konqueror', 'puffin'
    ]]) THEN 'mobile browser'
    WHEN contains(text, '(not set)') THEN text
    ELSE 'others'
END AS bucket
FROM (SELECT *, coalesce(lower(browser), 'nan') AS text FROM flat_sessions)
