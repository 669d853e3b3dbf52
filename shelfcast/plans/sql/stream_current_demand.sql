SELECT store_id, item_id, sale_date, report_id, units, versions FROM counting_reports
