WITH site_rules(action, site, prefix) AS (
  VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
         ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
low_value(pattern, regex) AS (
  SELECT '*^' || word || '^', '(^|[^A-Za-z0-9])' || word || '([^A-Za-z0-9]|$)'
  FROM unnest(['bets', 'casino', 'porn', 'xxx', 'spam', 'ads', 'adserver']) AS words(word)
  UNION ALL
  VALUES ('*/wp-login.php', '/wp-login\.php'), ('*/cgi-bin/', '/cgi-bin/'),
         ('*?*^sessionid=', '(?s)\?(.*[^A-Za-z0-9])?sessionid=')
),
parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
         regexp_extract(coalesce(url, ''), '://[^?#]*([^#]*)', 1) AS query
  FROM pages
),
judged AS (
  SELECT *,
         (SELECT arg_max({'rule': site || prefix, 'action': action}, length(site || prefix))
          FROM site_rules
          WHERE ends_with('.' || host, '.' || site) AND starts_with(path, prefix)) AS fit,
         (SELECT max({'length': length(pattern), 'pattern': pattern}).pattern
          FROM low_value
          WHERE regexp_matches(host || path || query, regex)) AS general
  FROM parts
)
SELECT page_id, host, path, fit.rule AS rule,
       coalesce(fit.action, CASE WHEN general IS NULL THEN 'allow' ELSE 'block' END) AS verdict,
       coalesce(fit.rule, general) AS pattern
FROM judged
