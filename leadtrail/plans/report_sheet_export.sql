SELECT
    row_no,
    CAST(unnest(range(1, 30)) AS INTEGER) AS column_no,
    -- The headings under which the business knows the report's columns.
    unnest([
        'Ad ID', 'Ad Name', 'Ad Group Name', 'Campaign Name', 'Ad Spend', 'Impressions',
        'Link Clicks', 'CTR%', 'CPM', 'CPLC', 'Inbound Requests', 'Apply Form Fills',
        'Leads Captured', 'CPLC (Lead Captured)', 'Leads Generated', 'CPLG', 'SDE ICP',
        'Cost per SDE ICP (Rs)', 'Assigned Leads (BDE + SCD)', 'CPLA', 'Prospect', 'SC', 'SD',
        'M0 RFD (SDE)', 'M-1 RFD (SDE)', 'M0 RFD (Generalist)', 'M-1 RFD (Generalist)',
        'Total RFD (All)', 'CPRFD'
    ]) AS label,
    unnest(list_value(*COLUMNS(* EXCLUDE (row_no)))) AS cell
FROM (
    SELECT row_no, concat(COLUMNS(* EXCLUDE (row_no)), '') FROM ad_performance_report
)
