-- The news export ready for training: the 59 features, then shares as ln(1 + shares).
SELECT
  CAST(timedelta AS DOUBLE) AS timedelta,
  CAST(n_tokens_title AS DOUBLE) AS n_tokens_title,
  CAST(n_tokens_content AS DOUBLE) AS n_tokens_content,
  CAST(n_unique_tokens AS DOUBLE) AS n_unique_tokens,
  CAST(n_non_stop_words AS DOUBLE) AS n_non_stop_words,
  CAST(n_non_stop_unique_tokens AS DOUBLE) AS n_non_stop_unique_tokens,
  CAST(num_hrefs AS DOUBLE) AS num_hrefs,
  CAST(num_self_hrefs AS DOUBLE) AS num_self_hrefs,
  CAST(num_imgs AS DOUBLE) AS num_imgs,
  CAST(num_videos AS DOUBLE) AS num_videos,
  CAST(average_token_length AS DOUBLE) AS average_token_length,
  CAST(num_keywords AS DOUBLE) AS num_keywords,
  CAST(data_channel_is_lifestyle AS DOUBLE) AS data_channel_is_lifestyle,
  CAST(data_channel_is_entertainment AS DOUBLE) AS data_channel_is_entertainment,
  CAST(data_channel_is_bus AS DOUBLE) AS data_channel_is_bus,
  CAST(data_channel_is_socmed AS DOUBLE) AS data_channel_is_socmed,
  CAST(data_channel_is_tech AS DOUBLE) AS data_channel_is_tech,
  CAST(data_channel_is_world AS DOUBLE) AS data_channel_is_world,
  CAST(kw_min_min AS DOUBLE) AS kw_min_min,
  CAST(kw_max_min AS DOUBLE) AS kw_max_min,
  CAST(kw_avg_min AS DOUBLE) AS kw_avg_min,
  CAST(kw_min_max AS DOUBLE) AS kw_min_max,
  CAST(kw_max_max AS DOUBLE) AS kw_max_max,
  CAST(kw_avg_max AS DOUBLE) AS kw_avg_max,
  CAST(kw_min_avg AS DOUBLE) AS kw_min_avg,
  CAST(kw_max_avg AS DOUBLE) AS kw_max_avg,
  CAST(kw_avg_avg AS DOUBLE) AS kw_avg_avg,
  CAST(self_reference_min_shares AS DOUBLE) AS self_reference_min_shares,
  CAST(self_reference_max_shares AS DOUBLE) AS self_reference_max_shares,
  CAST(self_reference_avg_sharess AS DOUBLE) AS self_reference_avg_sharess,
  CAST(weekday_is_monday AS DOUBLE) AS weekday_is_monday,
  CAST(weekday_is_tuesday AS DOUBLE) AS weekday_is_tuesday,
  CAST(weekday_is_wednesday AS DOUBLE) AS weekday_is_wednesday,
  CAST(weekday_is_thursday AS DOUBLE) AS weekday_is_thursday,
  CAST(weekday_is_friday AS DOUBLE) AS weekday_is_friday,
  CAST(weekday_is_saturday AS DOUBLE) AS weekday_is_saturday,
  CAST(weekday_is_sunday AS DOUBLE) AS weekday_is_sunday,
  CAST(is_weekend AS DOUBLE) AS is_weekend,
  CAST(LDA_00 AS DOUBLE) AS LDA_00,
  CAST(LDA_01 AS DOUBLE) AS LDA_01,
  CAST(LDA_02 AS DOUBLE) AS LDA_02,
  CAST(LDA_03 AS DOUBLE) AS LDA_03,
  CAST(LDA_04 AS DOUBLE) AS LDA_04,
  CAST(global_subjectivity AS DOUBLE) AS global_subjectivity,
  CAST(global_sentiment_polarity AS DOUBLE) AS global_sentiment_polarity,
  CAST(global_rate_positive_words AS DOUBLE) AS global_rate_positive_words,
  CAST(global_rate_negative_words AS DOUBLE) AS global_rate_negative_words,
  CAST(rate_positive_words AS DOUBLE) AS rate_positive_words,
  CAST(rate_negative_words AS DOUBLE) AS rate_negative_words,
  CAST(avg_positive_polarity AS DOUBLE) AS avg_positive_polarity,
  CAST(min_positive_polarity AS DOUBLE) AS min_positive_polarity,
  CAST(max_positive_polarity AS DOUBLE) AS max_positive_polarity,
  CAST(avg_negative_polarity AS DOUBLE) AS avg_negative_polarity,
  CAST(min_negative_polarity AS DOUBLE) AS min_negative_polarity,
  CAST(max_negative_polarity AS DOUBLE) AS max_negative_polarity,
  CAST(title_subjectivity AS DOUBLE) AS title_subjectivity,
  CAST(title_sentiment_polarity AS DOUBLE) AS title_sentiment_polarity,
  CAST(abs_title_subjectivity AS DOUBLE) AS abs_title_subjectivity,
  CAST(abs_title_sentiment_polarity AS DOUBLE) AS abs_title_sentiment_polarity,
  CASE WHEN shares > -1 THEN ln(1 + CAST(shares AS DOUBLE)) END AS shares
FROM news_articles
