-- Every article's features divided by their sample standard deviation, without centring.
WITH s AS (
  SELECT count(*) AS count_rows,
    stddev_samp(timedelta) AS timedelta,
    stddev_samp(n_tokens_title) AS n_tokens_title,
    stddev_samp(n_tokens_content) AS n_tokens_content,
    stddev_samp(n_unique_tokens) AS n_unique_tokens,
    stddev_samp(n_non_stop_words) AS n_non_stop_words,
    stddev_samp(n_non_stop_unique_tokens) AS n_non_stop_unique_tokens,
    stddev_samp(num_hrefs) AS num_hrefs,
    stddev_samp(num_self_hrefs) AS num_self_hrefs,
    stddev_samp(num_imgs) AS num_imgs,
    stddev_samp(num_videos) AS num_videos,
    stddev_samp(average_token_length) AS average_token_length,
    stddev_samp(num_keywords) AS num_keywords,
    stddev_samp(data_channel_is_lifestyle) AS data_channel_is_lifestyle,
    stddev_samp(data_channel_is_entertainment) AS data_channel_is_entertainment,
    stddev_samp(data_channel_is_bus) AS data_channel_is_bus,
    stddev_samp(data_channel_is_socmed) AS data_channel_is_socmed,
    stddev_samp(data_channel_is_tech) AS data_channel_is_tech,
    stddev_samp(data_channel_is_world) AS data_channel_is_world,
    stddev_samp(kw_min_min) AS kw_min_min,
    stddev_samp(kw_max_min) AS kw_max_min,
    stddev_samp(kw_avg_min) AS kw_avg_min,
    stddev_samp(kw_min_max) AS kw_min_max,
    stddev_samp(kw_max_max) AS kw_max_max,
    stddev_samp(kw_avg_max) AS kw_avg_max,
    stddev_samp(kw_min_avg) AS kw_min_avg,
    stddev_samp(kw_max_avg) AS kw_max_avg,
    stddev_samp(kw_avg_avg) AS kw_avg_avg,
    stddev_samp(self_reference_min_shares) AS self_reference_min_shares,
    stddev_samp(self_reference_max_shares) AS self_reference_max_shares,
    stddev_samp(self_reference_avg_sharess) AS self_reference_avg_sharess,
    stddev_samp(weekday_is_monday) AS weekday_is_monday,
    stddev_samp(weekday_is_tuesday) AS weekday_is_tuesday,
    stddev_samp(weekday_is_wednesday) AS weekday_is_wednesday,
    stddev_samp(weekday_is_thursday) AS weekday_is_thursday,
    stddev_samp(weekday_is_friday) AS weekday_is_friday,
    stddev_samp(weekday_is_saturday) AS weekday_is_saturday,
    stddev_samp(weekday_is_sunday) AS weekday_is_sunday,
    stddev_samp(is_weekend) AS is_weekend,
    stddev_samp(LDA_00) AS LDA_00,
    stddev_samp(LDA_01) AS LDA_01,
    stddev_samp(LDA_02) AS LDA_02,
    stddev_samp(LDA_03) AS LDA_03,
    stddev_samp(LDA_04) AS LDA_04,
    stddev_samp(global_subjectivity) AS global_subjectivity,
    stddev_samp(global_sentiment_polarity) AS global_sentiment_polarity,
    stddev_samp(global_rate_positive_words) AS global_rate_positive_words,
    stddev_samp(global_rate_negative_words) AS global_rate_negative_words,
    stddev_samp(rate_positive_words) AS rate_positive_words,
    stddev_samp(rate_negative_words) AS rate_negative_words,
    stddev_samp(avg_positive_polarity) AS avg_positive_polarity,
    stddev_samp(min_positive_polarity) AS min_positive_polarity,
    stddev_samp(max_positive_polarity) AS max_positive_polarity,
    stddev_samp(avg_negative_polarity) AS avg_negative_polarity,
    stddev_samp(min_negative_polarity) AS min_negative_polarity,
    stddev_samp(max_negative_polarity) AS max_negative_polarity,
    stddev_samp(title_subjectivity) AS title_subjectivity,
    stddev_samp(title_sentiment_polarity) AS title_sentiment_polarity,
    stddev_samp(abs_title_subjectivity) AS abs_title_subjectivity,
    stddev_samp(abs_title_sentiment_polarity) AS abs_title_sentiment_polarity
  FROM news_articles)
SELECT a.url,
  [a.timedelta * (CASE WHEN count_rows >= 2 AND s.timedelta <> 0 THEN 1.0 / s.timedelta ELSE 0.0 END),
   a.n_tokens_title * (CASE WHEN count_rows >= 2 AND s.n_tokens_title <> 0 THEN 1.0 / s.n_tokens_title ELSE 0.0 END),
   a.n_tokens_content * (CASE WHEN count_rows >= 2 AND s.n_tokens_content <> 0 THEN 1.0 / s.n_tokens_content ELSE 0.0 END),
   a.n_unique_tokens * (CASE WHEN count_rows >= 2 AND s.n_unique_tokens <> 0 THEN 1.0 / s.n_unique_tokens ELSE 0.0 END),
   a.n_non_stop_words * (CASE WHEN count_rows >= 2 AND s.n_non_stop_words <> 0 THEN 1.0 / s.n_non_stop_words ELSE 0.0 END),
   a.n_non_stop_unique_tokens * (CASE WHEN count_rows >= 2 AND s.n_non_stop_unique_tokens <> 0 THEN 1.0 / s.n_non_stop_unique_tokens ELSE 0.0 END),
   a.num_hrefs * (CASE WHEN count_rows >= 2 AND s.num_hrefs <> 0 THEN 1.0 / s.num_hrefs ELSE 0.0 END),
   a.num_self_hrefs * (CASE WHEN count_rows >= 2 AND s.num_self_hrefs <> 0 THEN 1.0 / s.num_self_hrefs ELSE 0.0 END),
   a.num_imgs * (CASE WHEN count_rows >= 2 AND s.num_imgs <> 0 THEN 1.0 / s.num_imgs ELSE 0.0 END),
   a.num_videos * (CASE WHEN count_rows >= 2 AND s.num_videos <> 0 THEN 1.0 / s.num_videos ELSE 0.0 END),
   a.average_token_length * (CASE WHEN count_rows >= 2 AND s.average_token_length <> 0 THEN 1.0 / s.average_token_length ELSE 0.0 END),
   a.num_keywords * (CASE WHEN count_rows >= 2 AND s.num_keywords <> 0 THEN 1.0 / s.num_keywords ELSE 0.0 END),
   a.data_channel_is_lifestyle * (CASE WHEN count_rows >= 2 AND s.data_channel_is_lifestyle <> 0 THEN 1.0 / s.data_channel_is_lifestyle ELSE 0.0 END),
   a.data_channel_is_entertainment * (CASE WHEN count_rows >= 2 AND s.data_channel_is_entertainment <> 0 THEN 1.0 / s.data_channel_is_entertainment ELSE 0.0 END),
   a.data_channel_is_bus * (CASE WHEN count_rows >= 2 AND s.data_channel_is_bus <> 0 THEN 1.0 / s.data_channel_is_bus ELSE 0.0 END),
   a.data_channel_is_socmed * (CASE WHEN count_rows >= 2 AND s.data_channel_is_socmed <> 0 THEN 1.0 / s.data_channel_is_socmed ELSE 0.0 END),
   a.data_channel_is_tech * (CASE WHEN count_rows >= 2 AND s.data_channel_is_tech <> 0 THEN 1.0 / s.data_channel_is_tech ELSE 0.0 END),
   a.data_channel_is_world * (CASE WHEN count_rows >= 2 AND s.data_channel_is_world <> 0 THEN 1.0 / s.data_channel_is_world ELSE 0.0 END),
   a.kw_min_min * (CASE WHEN count_rows >= 2 AND s.kw_min_min <> 0 THEN 1.0 / s.kw_min_min ELSE 0.0 END),
   a.kw_max_min * (CASE WHEN count_rows >= 2 AND s.kw_max_min <> 0 THEN 1.0 / s.kw_max_min ELSE 0.0 END),
   a.kw_avg_min * (CASE WHEN count_rows >= 2 AND s.kw_avg_min <> 0 THEN 1.0 / s.kw_avg_min ELSE 0.0 END),
   a.kw_min_max * (CASE WHEN count_rows >= 2 AND s.kw_min_max <> 0 THEN 1.0 / s.kw_min_max ELSE 0.0 END),
   a.kw_max_max * (CASE WHEN count_rows >= 2 AND s.kw_max_max <> 0 THEN 1.0 / s.kw_max_max ELSE 0.0 END),
   a.kw_avg_max * (CASE WHEN count_rows >= 2 AND s.kw_avg_max <> 0 THEN 1.0 / s.kw_avg_max ELSE 0.0 END),
   a.kw_min_avg * (CASE WHEN count_rows >= 2 AND s.kw_min_avg <> 0 THEN 1.0 / s.kw_min_avg ELSE 0.0 END),
   a.kw_max_avg * (CASE WHEN count_rows >= 2 AND s.kw_max_avg <> 0 THEN 1.0 / s.kw_max_avg ELSE 0.0 END),
   a.kw_avg_avg * (CASE WHEN count_rows >= 2 AND s.kw_avg_avg <> 0 THEN 1.0 / s.kw_avg_avg ELSE 0.0 END),
   a.self_reference_min_shares * (CASE WHEN count_rows >= 2 AND s.self_reference_min_shares <> 0 THEN 1.0 / s.self_reference_min_shares ELSE 0.0 END),
   a.self_reference_max_shares * (CASE WHEN count_rows >= 2 AND s.self_reference_max_shares <> 0 THEN 1.0 / s.self_reference_max_shares ELSE 0.0 END),
   a.self_reference_avg_sharess * (CASE WHEN count_rows >= 2 AND s.self_reference_avg_sharess <> 0 THEN 1.0 / s.self_reference_avg_sharess ELSE 0.0 END),
   a.weekday_is_monday * (CASE WHEN count_rows >= 2 AND s.weekday_is_monday <> 0 THEN 1.0 / s.weekday_is_monday ELSE 0.0 END),
   a.weekday_is_tuesday * (CASE WHEN count_rows >= 2 AND s.weekday_is_tuesday <> 0 THEN 1.0 / s.weekday_is_tuesday ELSE 0.0 END),
   a.weekday_is_wednesday * (CASE WHEN count_rows >= 2 AND s.weekday_is_wednesday <> 0 THEN 1.0 / s.weekday_is_wednesday ELSE 0.0 END),
   a.weekday_is_thursday * (CASE WHEN count_rows >= 2 AND s.weekday_is_thursday <> 0 THEN 1.0 / s.weekday_is_thursday ELSE 0.0 END),
   a.weekday_is_friday * (CASE WHEN count_rows >= 2 AND s.weekday_is_friday <> 0 THEN 1.0 / s.weekday_is_friday ELSE 0.0 END),
   a.weekday_is_saturday * (CASE WHEN count_rows >= 2 AND s.weekday_is_saturday <> 0 THEN 1.0 / s.weekday_is_saturday ELSE 0.0 END),
   a.weekday_is_sunday * (CASE WHEN count_rows >= 2 AND s.weekday_is_sunday <> 0 THEN 1.0 / s.weekday_is_sunday ELSE 0.0 END),
   a.is_weekend * (CASE WHEN count_rows >= 2 AND s.is_weekend <> 0 THEN 1.0 / s.is_weekend ELSE 0.0 END),
   a.LDA_00 * (CASE WHEN count_rows >= 2 AND s.LDA_00 <> 0 THEN 1.0 / s.LDA_00 ELSE 0.0 END),
   a.LDA_01 * (CASE WHEN count_rows >= 2 AND s.LDA_01 <> 0 THEN 1.0 / s.LDA_01 ELSE 0.0 END),
   a.LDA_02 * (CASE WHEN count_rows >= 2 AND s.LDA_02 <> 0 THEN 1.0 / s.LDA_02 ELSE 0.0 END),
   a.LDA_03 * (CASE WHEN count_rows >= 2 AND s.LDA_03 <> 0 THEN 1.0 / s.LDA_03 ELSE 0.0 END),
   a.LDA_04 * (CASE WHEN count_rows >= 2 AND s.LDA_04 <> 0 THEN 1.0 / s.LDA_04 ELSE 0.0 END),
   a.global_subjectivity * (CASE WHEN count_rows >= 2 AND s.global_subjectivity <> 0 THEN 1.0 / s.global_subjectivity ELSE 0.0 END),
   a.global_sentiment_polarity * (CASE WHEN count_rows >= 2 AND s.global_sentiment_polarity <> 0 THEN 1.0 / s.global_sentiment_polarity ELSE 0.0 END),
   a.global_rate_positive_words * (CASE WHEN count_rows >= 2 AND s.global_rate_positive_words <> 0 THEN 1.0 / s.global_rate_positive_words ELSE 0.0 END),
   a.global_rate_negative_words * (CASE WHEN count_rows >= 2 AND s.global_rate_negative_words <> 0 THEN 1.0 / s.global_rate_negative_words ELSE 0.0 END),
   a.rate_positive_words * (CASE WHEN count_rows >= 2 AND s.rate_positive_words <> 0 THEN 1.0 / s.rate_positive_words ELSE 0.0 END),
   a.rate_negative_words * (CASE WHEN count_rows >= 2 AND s.rate_negative_words <> 0 THEN 1.0 / s.rate_negative_words ELSE 0.0 END),
   a.avg_positive_polarity * (CASE WHEN count_rows >= 2 AND s.avg_positive_polarity <> 0 THEN 1.0 / s.avg_positive_polarity ELSE 0.0 END),
   a.min_positive_polarity * (CASE WHEN count_rows >= 2 AND s.min_positive_polarity <> 0 THEN 1.0 / s.min_positive_polarity ELSE 0.0 END),
   a.max_positive_polarity * (CASE WHEN count_rows >= 2 AND s.max_positive_polarity <> 0 THEN 1.0 / s.max_positive_polarity ELSE 0.0 END),
   a.avg_negative_polarity * (CASE WHEN count_rows >= 2 AND s.avg_negative_polarity <> 0 THEN 1.0 / s.avg_negative_polarity ELSE 0.0 END),
   a.min_negative_polarity * (CASE WHEN count_rows >= 2 AND s.min_negative_polarity <> 0 THEN 1.0 / s.min_negative_polarity ELSE 0.0 END),
   a.max_negative_polarity * (CASE WHEN count_rows >= 2 AND s.max_negative_polarity <> 0 THEN 1.0 / s.max_negative_polarity ELSE 0.0 END),
   a.title_subjectivity * (CASE WHEN count_rows >= 2 AND s.title_subjectivity <> 0 THEN 1.0 / s.title_subjectivity ELSE 0.0 END),
   a.title_sentiment_polarity * (CASE WHEN count_rows >= 2 AND s.title_sentiment_polarity <> 0 THEN 1.0 / s.title_sentiment_polarity ELSE 0.0 END),
   a.abs_title_subjectivity * (CASE WHEN count_rows >= 2 AND s.abs_title_subjectivity <> 0 THEN 1.0 / s.abs_title_subjectivity ELSE 0.0 END),
   a.abs_title_sentiment_polarity * (CASE WHEN count_rows >= 2 AND s.abs_title_sentiment_polarity <> 0 THEN 1.0 / s.abs_title_sentiment_polarity ELSE 0.0 END)] AS scaled
FROM news_articles a, s
