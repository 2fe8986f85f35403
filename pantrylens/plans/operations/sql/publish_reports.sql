-- uses: report_daily_activity, report_nearest_supplier, report_recipe_suggestion
-- uses: report_regional_customers, report_urgent_top_parts
SELECT 'report_nearest_supplier' AS report, count(*) AS row_count FROM report_nearest_supplier
UNION ALL SELECT 'report_recipe_suggestion', count(*) FROM report_recipe_suggestion
UNION ALL SELECT 'report_regional_customers', count(*) FROM report_regional_customers
UNION ALL SELECT 'report_daily_activity', count(*) FROM report_daily_activity
UNION ALL SELECT 'report_urgent_top_parts', count(*) FROM report_urgent_top_parts
