"""Jobs: report functions of (spark, source_dir) and the writing refresh jobs."""
