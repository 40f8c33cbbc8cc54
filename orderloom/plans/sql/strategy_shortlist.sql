-- uses: top_products_mtd, dormant_products, agent_leaderboards
SELECT 'keep' AS shortlist, ranking, product_name AS entry_name FROM top_products_mtd
WHERE ranked_by = 'revenue' AND ranking <= 6
UNION ALL SELECT 'exit', ranking, product_name FROM dormant_products WHERE ranking <= 6
UNION ALL SELECT 'agents_month', ranking, campaign FROM agent_leaderboards WHERE period = 'mtd' AND ranking <= 10
UNION ALL SELECT 'agents_last_quarter', ranking, campaign FROM agent_leaderboards WHERE period = 'last_quarter'
