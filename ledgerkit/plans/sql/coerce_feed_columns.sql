-- Blank, valid, invalid and leniently valid counts per date and number column.
SELECT 'voucher_date' AS column_name, count(*) FILTER (WHERE (voucher_date IS NULL OR voucher_date = '')) AS n_blank, count(*) FILTER (WHERE NOT (voucher_date IS NULL OR voucher_date = '') AND ((CASE WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(voucher_date, '/')[3] AS INTEGER), CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(voucher_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) END, CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(voucher_date, '-')[1] AS INTEGER), CAST(string_split(voucher_date, '-')[2] AS INTEGER), CAST(string_split(voucher_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_valid, count(*) FILTER (WHERE NOT (voucher_date IS NULL OR voucher_date = '') AND NOT ((CASE WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(voucher_date, '/')[3] AS INTEGER), CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(voucher_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) END, CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(voucher_date, '-')[1] AS INTEGER), CAST(string_split(voucher_date, '-')[2] AS INTEGER), CAST(string_split(voucher_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_invalid, count(*) FILTER (WHERE NOT (voucher_date IS NULL OR voucher_date = '') AND ((CASE WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(voucher_date, '/')[3] AS INTEGER), CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(voucher_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(voucher_date, '/')[3] AS INTEGER) END, CAST(string_split(voucher_date, '/')[1] AS INTEGER), CAST(string_split(voucher_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(voucher_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(voucher_date, '-')[1] AS INTEGER), CAST(string_split(voucher_date, '-')[2] AS INTEGER), CAST(string_split(voucher_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_lenient_valid FROM voucher_feed
UNION ALL
SELECT 'invoice_date' AS column_name, count(*) FILTER (WHERE (invoice_date IS NULL OR invoice_date = '')) AS n_blank, count(*) FILTER (WHERE NOT (invoice_date IS NULL OR invoice_date = '') AND ((CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(invoice_date, '/')[3] AS INTEGER), CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(invoice_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) END, CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(invoice_date, '-')[1] AS INTEGER), CAST(string_split(invoice_date, '-')[2] AS INTEGER), CAST(string_split(invoice_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_valid, count(*) FILTER (WHERE NOT (invoice_date IS NULL OR invoice_date = '') AND NOT ((CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(invoice_date, '/')[3] AS INTEGER), CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(invoice_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) END, CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(invoice_date, '-')[1] AS INTEGER), CAST(string_split(invoice_date, '-')[2] AS INTEGER), CAST(string_split(invoice_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_invalid, count(*) FILTER (WHERE NOT (invoice_date IS NULL OR invoice_date = '') AND ((CASE WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(invoice_date, '/')[3] AS INTEGER), CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(invoice_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(invoice_date, '/')[3] AS INTEGER) END, CAST(string_split(invoice_date, '/')[1] AS INTEGER), CAST(string_split(invoice_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(invoice_date, '-')[1] AS INTEGER), CAST(string_split(invoice_date, '-')[2] AS INTEGER), CAST(string_split(invoice_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_lenient_valid FROM voucher_feed
UNION ALL
SELECT 'due_date' AS column_name, count(*) FILTER (WHERE (due_date IS NULL OR due_date = '')) AS n_blank, count(*) FILTER (WHERE NOT (due_date IS NULL OR due_date = '') AND ((CASE WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(due_date, '/')[3] AS INTEGER), CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(due_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(due_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(due_date, '/')[3] AS INTEGER) END, CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(due_date, '-')[1] AS INTEGER), CAST(string_split(due_date, '-')[2] AS INTEGER), CAST(string_split(due_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_valid, count(*) FILTER (WHERE NOT (due_date IS NULL OR due_date = '') AND NOT ((CASE WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(due_date, '/')[3] AS INTEGER), CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(due_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(due_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(due_date, '/')[3] AS INTEGER) END, CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(due_date, '-')[1] AS INTEGER), CAST(string_split(due_date, '-')[2] AS INTEGER), CAST(string_split(due_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_invalid, count(*) FILTER (WHERE NOT (due_date IS NULL OR due_date = '') AND ((CASE WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(due_date, '/')[3] AS INTEGER), CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(due_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(due_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(due_date, '/')[3] AS INTEGER) END, CAST(string_split(due_date, '/')[1] AS INTEGER), CAST(string_split(due_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(due_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(due_date, '-')[1] AS INTEGER), CAST(string_split(due_date, '-')[2] AS INTEGER), CAST(string_split(due_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_lenient_valid FROM voucher_feed
UNION ALL
SELECT 'discount_date' AS column_name, count(*) FILTER (WHERE (discount_date IS NULL OR discount_date = '')) AS n_blank, count(*) FILTER (WHERE NOT (discount_date IS NULL OR discount_date = '') AND ((CASE WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(discount_date, '/')[3] AS INTEGER), CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(discount_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(discount_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(discount_date, '/')[3] AS INTEGER) END, CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(discount_date, '-')[1] AS INTEGER), CAST(string_split(discount_date, '-')[2] AS INTEGER), CAST(string_split(discount_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_valid, count(*) FILTER (WHERE NOT (discount_date IS NULL OR discount_date = '') AND NOT ((CASE WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(discount_date, '/')[3] AS INTEGER), CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(discount_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(discount_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(discount_date, '/')[3] AS INTEGER) END, CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(discount_date, '-')[1] AS INTEGER), CAST(string_split(discount_date, '-')[2] AS INTEGER), CAST(string_split(discount_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_invalid, count(*) FILTER (WHERE NOT (discount_date IS NULL OR discount_date = '') AND ((CASE WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try(make_date(CAST(string_split(discount_date, '/')[3] AS INTEGER), CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}') THEN try(make_date(CASE WHEN CAST(string_split(discount_date, '/')[3] AS INTEGER) >= 50 THEN 1900 + CAST(string_split(discount_date, '/')[3] AS INTEGER) ELSE 2000 + CAST(string_split(discount_date, '/')[3] AS INTEGER) END, CAST(string_split(discount_date, '/')[1] AS INTEGER), CAST(string_split(discount_date, '/')[2] AS INTEGER))) WHEN regexp_full_match(discount_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try(make_date(CAST(string_split(discount_date, '-')[1] AS INTEGER), CAST(string_split(discount_date, '-')[2] AS INTEGER), CAST(string_split(discount_date, '-')[3] AS INTEGER))) END) IS NOT NULL)) AS n_lenient_valid FROM voucher_feed
UNION ALL
SELECT 'invoice_amt', count(*) FILTER (WHERE (invoice_amt IS NULL OR invoice_amt = '')), count(*) FILTER (WHERE NOT (invoice_amt IS NULL OR invoice_amt = '') AND coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (invoice_amt IS NULL OR invoice_amt = '') AND NOT coalesce(regexp_full_match(invoice_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(invoice_amt) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (invoice_amt IS NULL OR invoice_amt = '') AND coalesce(regexp_full_match(invoice_amt, '\s*(\(\s*\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\)|[+-]?\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|\$[+-]([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*') AND TRY_CAST(regexp_replace(invoice_amt, '[()$,[:space:]]', '', 'g') AS DECIMAL(19,4)) IS NOT NULL, false)) FROM voucher_feed
UNION ALL
SELECT 'non_disc_amt', count(*) FILTER (WHERE (non_disc_amt IS NULL OR non_disc_amt = '')), count(*) FILTER (WHERE NOT (non_disc_amt IS NULL OR non_disc_amt = '') AND coalesce(regexp_full_match(non_disc_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(non_disc_amt) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (non_disc_amt IS NULL OR non_disc_amt = '') AND NOT coalesce(regexp_full_match(non_disc_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(non_disc_amt) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (non_disc_amt IS NULL OR non_disc_amt = '') AND coalesce(regexp_full_match(non_disc_amt, '\s*(\(\s*\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\)|[+-]?\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|\$[+-]([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*') AND TRY_CAST(regexp_replace(non_disc_amt, '[()$,[:space:]]', '', 'g') AS DECIMAL(19,4)) IS NOT NULL, false)) FROM voucher_feed
UNION ALL
SELECT 'gl_amt', count(*) FILTER (WHERE (gl_amt IS NULL OR gl_amt = '')), count(*) FILTER (WHERE NOT (gl_amt IS NULL OR gl_amt = '') AND coalesce(regexp_full_match(gl_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(gl_amt) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (gl_amt IS NULL OR gl_amt = '') AND NOT coalesce(regexp_full_match(gl_amt, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(gl_amt) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (gl_amt IS NULL OR gl_amt = '') AND coalesce(regexp_full_match(gl_amt, '\s*(\(\s*\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\)|[+-]?\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|\$[+-]([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*') AND TRY_CAST(regexp_replace(gl_amt, '[()$,[:space:]]', '', 'g') AS DECIMAL(19,4)) IS NOT NULL, false)) FROM voucher_feed
UNION ALL
SELECT 'exp_units', count(*) FILTER (WHERE (exp_units IS NULL OR exp_units = '')), count(*) FILTER (WHERE NOT (exp_units IS NULL OR exp_units = '') AND coalesce(regexp_full_match(exp_units, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(exp_units) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (exp_units IS NULL OR exp_units = '') AND NOT coalesce(regexp_full_match(exp_units, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(exp_units) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (exp_units IS NULL OR exp_units = '') AND coalesce(regexp_full_match(exp_units, '\s*(\(\s*\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\)|[+-]?\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|\$[+-]([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*') AND TRY_CAST(regexp_replace(exp_units, '[()$,[:space:]]', '', 'g') AS DECIMAL(19,4)) IS NOT NULL, false)) FROM voucher_feed
UNION ALL
SELECT 'exp_amount', count(*) FILTER (WHERE (exp_amount IS NULL OR exp_amount = '')), count(*) FILTER (WHERE NOT (exp_amount IS NULL OR exp_amount = '') AND coalesce(regexp_full_match(exp_amount, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(exp_amount) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (exp_amount IS NULL OR exp_amount = '') AND NOT coalesce(regexp_full_match(exp_amount, '\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND TRY_CAST(trim(exp_amount) AS DECIMAL(19,4)) IS NOT NULL, false)), count(*) FILTER (WHERE NOT (exp_amount IS NULL OR exp_amount = '') AND coalesce(regexp_full_match(exp_amount, '\s*(\(\s*\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\)|[+-]?\$?([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?|\$[+-]([0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?|[0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?)\s*') AND TRY_CAST(regexp_replace(exp_amount, '[()$,[:space:]]', '', 'g') AS DECIMAL(19,4)) IS NOT NULL, false)) FROM voucher_feed
