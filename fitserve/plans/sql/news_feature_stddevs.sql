-- Sample standard deviation of every news feature, and its reciprocal (0 for 0).
WITH n AS (SELECT count(*) AS rows FROM news_articles),
s AS (SELECT unnest([
  {'feature': 'timedelta', 'position': 0, 'sd': (SELECT stddev_samp(timedelta) FROM news_articles)},
  {'feature': 'n_tokens_title', 'position': 1, 'sd': (SELECT stddev_samp(n_tokens_title) FROM news_articles)},
  {'feature': 'n_tokens_content', 'position': 2, 'sd': (SELECT stddev_samp(n_tokens_content) FROM news_articles)},
  {'feature': 'n_unique_tokens', 'position': 3, 'sd': (SELECT stddev_samp(n_unique_tokens) FROM news_articles)},
  {'feature': 'n_non_stop_words', 'position': 4, 'sd': (SELECT stddev_samp(n_non_stop_words) FROM news_articles)},
  {'feature': 'n_non_stop_unique_tokens', 'position': 5, 'sd': (SELECT stddev_samp(n_non_stop_unique_tokens) FROM news_articles)},
  {'feature': 'num_hrefs', 'position': 6, 'sd': (SELECT stddev_samp(num_hrefs) FROM news_articles)},
  {'feature': 'num_self_hrefs', 'position': 7, 'sd': (SELECT stddev_samp(num_self_hrefs) FROM news_articles)},
  {'feature': 'num_imgs', 'position': 8, 'sd': (SELECT stddev_samp(num_imgs) FROM news_articles)},
  {'feature': 'num_videos', 'position': 9, 'sd': (SELECT stddev_samp(num_videos) FROM news_articles)},
  {'feature': 'average_token_length', 'position': 10, 'sd': (SELECT stddev_samp(average_token_length) FROM news_articles)},
  {'feature': 'num_keywords', 'position': 11, 'sd': (SELECT stddev_samp(num_keywords) FROM news_articles)},
  {'feature': 'data_channel_is_lifestyle', 'position': 12, 'sd': (SELECT stddev_samp(data_channel_is_lifestyle) FROM news_articles)},
  {'feature': 'data_channel_is_entertainment', 'position': 13, 'sd': (SELECT stddev_samp(data_channel_is_entertainment) FROM news_articles)},
  {'feature': 'data_channel_is_bus', 'position': 14, 'sd': (SELECT stddev_samp(data_channel_is_bus) FROM news_articles)},
  {'feature': 'data_channel_is_socmed', 'position': 15, 'sd': (SELECT stddev_samp(data_channel_is_socmed) FROM news_articles)},
  {'feature': 'data_channel_is_tech', 'position': 16, 'sd': (SELECT stddev_samp(data_channel_is_tech) FROM news_articles)},
  {'feature': 'data_channel_is_world', 'position': 17, 'sd': (SELECT stddev_samp(data_channel_is_world) FROM news_articles)},
  {'feature': 'kw_min_min', 'position': 18, 'sd': (SELECT stddev_samp(kw_min_min) FROM news_articles)},
  {'feature': 'kw_max_min', 'position': 19, 'sd': (SELECT stddev_samp(kw_max_min) FROM news_articles)},
  {'feature': 'kw_avg_min', 'position': 20, 'sd': (SELECT stddev_samp(kw_avg_min) FROM news_articles)},
  {'feature': 'kw_min_max', 'position': 21, 'sd': (SELECT stddev_samp(kw_min_max) FROM news_articles)},
  {'feature': 'kw_max_max', 'position': 22, 'sd': (SELECT stddev_samp(kw_max_max) FROM news_articles)},
  {'feature': 'kw_avg_max', 'position': 23, 'sd': (SELECT stddev_samp(kw_avg_max) FROM news_articles)},
  {'feature': 'kw_min_avg', 'position': 24, 'sd': (SELECT stddev_samp(kw_min_avg) FROM news_articles)},
  {'feature': 'kw_max_avg', 'position': 25, 'sd': (SELECT stddev_samp(kw_max_avg) FROM news_articles)},
  {'feature': 'kw_avg_avg', 'position': 26, 'sd': (SELECT stddev_samp(kw_avg_avg) FROM news_articles)},
  {'feature': 'self_reference_min_shares', 'position': 27, 'sd': (SELECT stddev_samp(self_reference_min_shares) FROM news_articles)},
  {'feature': 'self_reference_max_shares', 'position': 28, 'sd': (SELECT stddev_samp(self_reference_max_shares) FROM news_articles)},
  {'feature': 'self_reference_avg_sharess', 'position': 29, 'sd': (SELECT stddev_samp(self_reference_avg_sharess) FROM news_articles)},
  {'feature': 'weekday_is_monday', 'position': 30, 'sd': (SELECT stddev_samp(weekday_is_monday) FROM news_articles)},
  {'feature': 'weekday_is_tuesday', 'position': 31, 'sd': (SELECT stddev_samp(weekday_is_tuesday) FROM news_articles)},
  {'feature': 'weekday_is_wednesday', 'position': 32, 'sd': (SELECT stddev_samp(weekday_is_wednesday) FROM news_articles)},
  {'feature': 'weekday_is_thursday', 'position': 33, 'sd': (SELECT stddev_samp(weekday_is_thursday) FROM news_articles)},
  {'feature': 'weekday_is_friday', 'position': 34, 'sd': (SELECT stddev_samp(weekday_is_friday) FROM news_articles)},
  {'feature': 'weekday_is_saturday', 'position': 35, 'sd': (SELECT stddev_samp(weekday_is_saturday) FROM news_articles)},
  {'feature': 'weekday_is_sunday', 'position': 36, 'sd': (SELECT stddev_samp(weekday_is_sunday) FROM news_articles)},
  {'feature': 'is_weekend', 'position': 37, 'sd': (SELECT stddev_samp(is_weekend) FROM news_articles)},
  {'feature': 'LDA_00', 'position': 38, 'sd': (SELECT stddev_samp(LDA_00) FROM news_articles)},
  {'feature': 'LDA_01', 'position': 39, 'sd': (SELECT stddev_samp(LDA_01) FROM news_articles)},
  {'feature': 'LDA_02', 'position': 40, 'sd': (SELECT stddev_samp(LDA_02) FROM news_articles)},
  {'feature': 'LDA_03', 'position': 41, 'sd': (SELECT stddev_samp(LDA_03) FROM news_articles)},
  {'feature': 'LDA_04', 'position': 42, 'sd': (SELECT stddev_samp(LDA_04) FROM news_articles)},
  {'feature': 'global_subjectivity', 'position': 43, 'sd': (SELECT stddev_samp(global_subjectivity) FROM news_articles)},
  {'feature': 'global_sentiment_polarity', 'position': 44, 'sd': (SELECT stddev_samp(global_sentiment_polarity) FROM news_articles)},
  {'feature': 'global_rate_positive_words', 'position': 45, 'sd': (SELECT stddev_samp(global_rate_positive_words) FROM news_articles)},
  {'feature': 'global_rate_negative_words', 'position': 46, 'sd': (SELECT stddev_samp(global_rate_negative_words) FROM news_articles)},
  {'feature': 'rate_positive_words', 'position': 47, 'sd': (SELECT stddev_samp(rate_positive_words) FROM news_articles)},
  {'feature': 'rate_negative_words', 'position': 48, 'sd': (SELECT stddev_samp(rate_negative_words) FROM news_articles)},
  {'feature': 'avg_positive_polarity', 'position': 49, 'sd': (SELECT stddev_samp(avg_positive_polarity) FROM news_articles)},
  {'feature': 'min_positive_polarity', 'position': 50, 'sd': (SELECT stddev_samp(min_positive_polarity) FROM news_articles)},
  {'feature': 'max_positive_polarity', 'position': 51, 'sd': (SELECT stddev_samp(max_positive_polarity) FROM news_articles)},
  {'feature': 'avg_negative_polarity', 'position': 52, 'sd': (SELECT stddev_samp(avg_negative_polarity) FROM news_articles)},
  {'feature': 'min_negative_polarity', 'position': 53, 'sd': (SELECT stddev_samp(min_negative_polarity) FROM news_articles)},
  {'feature': 'max_negative_polarity', 'position': 54, 'sd': (SELECT stddev_samp(max_negative_polarity) FROM news_articles)},
  {'feature': 'title_subjectivity', 'position': 55, 'sd': (SELECT stddev_samp(title_subjectivity) FROM news_articles)},
  {'feature': 'title_sentiment_polarity', 'position': 56, 'sd': (SELECT stddev_samp(title_sentiment_polarity) FROM news_articles)},
  {'feature': 'abs_title_subjectivity', 'position': 57, 'sd': (SELECT stddev_samp(abs_title_subjectivity) FROM news_articles)},
  {'feature': 'abs_title_sentiment_polarity', 'position': 58, 'sd': (SELECT stddev_samp(abs_title_sentiment_polarity) FROM news_articles)}
]) AS r)
SELECT r.feature AS feature, CAST(r.position AS INTEGER) AS position,
  CASE WHEN (SELECT rows FROM n) >= 2 THEN r.sd ELSE 0.0 END AS stddev,
  CASE WHEN (SELECT rows FROM n) >= 2 AND r.sd <> 0 THEN 1.0 / r.sd ELSE 0.0 END AS factor
FROM s
