WITH pages AS (
    SELECT fetch_id, regexp_extract_all(array_to_string(regexp_extract_all(
               regexp_replace(html, '(?s)<!--.*?-->', '', 'g'), '(?is)<tbody.*?</tbody>'), ''),
               '(?is)<tr.*?</tr>') AS trs
    FROM rate_pages
), trs AS (
    SELECT fetch_id, unnest(trs) AS tr, generate_subscripts(trs, 1) AS row_no FROM pages
), tds AS (
    SELECT fetch_id, row_no, regexp_extract_all(tr, '(?is)<td.*?</td>') AS tds FROM trs
), cells AS (
    SELECT fetch_id, row_no, generate_subscripts(tds, 1) AS cell_no,
           regexp_replace(unnest(tds), '(\s|&nbsp;)*<[^>]*>(\s|&nbsp;)*', '', 'g') AS text
    FROM tds
), dollar_cells AS (
    SELECT *, translate(text, ',.', '') AS digits FROM cells
    QUALIFY bool_or(contains(text, 'USD')) OVER (PARTITION BY fetch_id, row_no)
), chosen AS (
    SELECT fetch_id, digits::DOUBLE AS usd_sell,
           usd_sell / 10 ** length(regexp_extract(text, '[,.](\d\d?)$', 1)) AS usd_sell_decimal
    FROM dollar_cells
    WHERE regexp_full_match(digits, '\d+') AND try_cast(digits AS DOUBLE) > 20000
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY row_no, cell_no DESC) = 1
)
SELECT fetch_id, make_timestamp(epoch_us(fetched_at))::DATE AS rate_date, usd_sell, usd_sell_decimal
FROM rate_pages LEFT JOIN chosen USING (fetch_id)
