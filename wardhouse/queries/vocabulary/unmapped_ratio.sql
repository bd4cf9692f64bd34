-- uses: remap_cdm
SELECT domain, row_count, unmapped_count, unmapped_pct FROM remap_cdm WHERE domain <> 'total'
