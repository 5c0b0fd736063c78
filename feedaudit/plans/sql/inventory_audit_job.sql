-- uses: audit_reports
SELECT * EXCLUDE (report_type, report_id) FROM audit_reports WHERE report_type = 'INVENTORY'
